"""Structured Streaming jobs.

Counting streams (hourly events, load monitoring, sliding windows) keep
running totals in the state store and write the updated totals of every
micro-batch into a table with ``foreachBatch``; totals are idempotent, so a
replayed batch leaves the table unchanged.  No watermark is set: these marts
keep every late row by design, and their state holds one row per hour or
window only.

Session-level streams (purchases, session windows, the archive loader) treat
sessions as never closing.  Each micro-batch appends its rows to a history
table under a batch id derived from the epoch, then recomputes the sessions it
touched over their whole history and replaces them in the mart.
"""
