"""clickmart: a PySpark engine for e-commerce clickstream feeds.

Four hourly feeds (browser, location, geo, device) are loaded into raw
tables, joined into one wide core event table, and turned into purchase,
traffic and load-monitoring marts that feed a dashboard.  Everything is
expressed with DataFrames so that Catalyst plans the joins, windows and
aggregations; Python runs only inside the archive reader.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
