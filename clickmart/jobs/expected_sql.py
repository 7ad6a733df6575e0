"""Plain SQL statements of what the jobs compute.

They are written for DuckDB over the delivered tables registered as views
under their own names, and serve as an independent statement of each job's
result: the purchase match, for example, is a join with ``min`` here rather
than the running window the Spark job uses.  The building blocks are common
table expressions that the per-job statements compose.
"""

from __future__ import annotations

# Raw tables with NULLs read as type defaults.
RAW_DEFAULTS_CTES = """
b AS (
  SELECT coalesce(event_id, '') AS event_id,
         coalesce(event_timestamp, TIMESTAMP '1970-01-01 00:00:00') AS event_timestamp,
         coalesce(event_type, '') AS event_type,
         coalesce(click_id, '') AS click_id,
         coalesce(browser_name, '') AS browser_name,
         coalesce(browser_user_agent, '') AS browser_user_agent,
         coalesce(browser_language, '') AS browser_language,
         coalesce(file_key_date, TIMESTAMP '1970-01-01 00:00:00') AS file_key_date
  FROM raw_browser_events
),
l AS (
  SELECT coalesce(event_id, '') AS event_id,
         coalesce(page_url, '') AS page_url,
         coalesce(page_url_path, '') AS page_url_path,
         coalesce(referer_url, '') AS referer_url,
         coalesce(referer_medium, '') AS referer_medium,
         coalesce(utm_medium, '') AS utm_medium,
         coalesce(utm_source, '') AS utm_source,
         coalesce(utm_content, '') AS utm_content,
         coalesce(utm_campaign, '') AS utm_campaign,
         coalesce(file_key_date, TIMESTAMP '1970-01-01 00:00:00') AS file_key_date
  FROM raw_location_events
),
g_raw AS (
  SELECT coalesce(click_id, '') AS click_id,
         coalesce(geo_country, '') AS geo_country,
         coalesce(geo_timezone, '') AS geo_timezone,
         coalesce(geo_region_name, '') AS geo_region_name,
         coalesce(ip_address, '0.0.0.0') AS ip_address,
         coalesce(geo_latitude, 0.0) AS geo_latitude,
         coalesce(geo_longitude, 0.0) AS geo_longitude,
         coalesce(file_key_date, TIMESTAMP '1970-01-01 00:00:00') AS file_key_date
  FROM raw_geo_events
),
d_raw AS (
  SELECT coalesce(click_id, '') AS click_id,
         coalesce(os, '') AS os,
         coalesce(os_name, '') AS os_name,
         coalesce(os_timezone, '') AS os_timezone,
         coalesce(device_type, '') AS device_type,
         coalesce(device_is_mobile, 0) AS device_is_mobile,
         coalesce(user_custom_id, '') AS user_custom_id,
         coalesce(user_domain_id, '') AS user_domain_id,
         coalesce(file_key_date, TIMESTAMP '1970-01-01 00:00:00') AS file_key_date
  FROM raw_device_events
),
g AS (
  SELECT click_id, geo_country, geo_timezone, geo_region_name, ip_address,
         geo_latitude, geo_longitude, min(file_key_date) AS first_seen
  FROM g_raw GROUP BY ALL
),
d AS (
  SELECT click_id, os, os_name, os_timezone, device_type, device_is_mobile,
         user_custom_id, user_domain_id, min(file_key_date) AS first_seen
  FROM d_raw GROUP BY ALL
)"""

_CORE_SELECT = """
  SELECT b.event_id, b.event_timestamp, b.event_type, b.click_id, b.browser_name,
         b.browser_user_agent, b.browser_language,
         coalesce(l.page_url, '') AS page_url,
         coalesce(l.page_url_path, '') AS page_url_path,
         coalesce(l.referer_url, '') AS referer_url,
         coalesce(l.referer_medium, '') AS referer_medium,
         coalesce(l.utm_medium, '') AS utm_medium,
         coalesce(l.utm_source, '') AS utm_source,
         coalesce(l.utm_content, '') AS utm_content,
         coalesce(l.utm_campaign, '') AS utm_campaign,
         coalesce(g.geo_country, '') AS geo_country,
         coalesce(g.geo_timezone, '') AS geo_timezone,
         coalesce(g.geo_region_name, '') AS geo_region_name,
         coalesce(g.ip_address, '0.0.0.0') AS ip_address,
         coalesce(g.geo_latitude, 0.0) AS geo_latitude,
         coalesce(g.geo_longitude, 0.0) AS geo_longitude,
         coalesce(d.os, '') AS os,
         coalesce(d.os_name, '') AS os_name,
         coalesce(d.os_timezone, '') AS os_timezone,
         coalesce(d.device_type, '') AS device_type,
         coalesce(d.device_is_mobile, 0) AS device_is_mobile,
         coalesce(d.user_custom_id, '') AS user_custom_id,
         coalesce(d.user_domain_id, '') AS user_domain_id,
         b.file_key_date
  FROM b"""

# Core rows matching side rows of any load hour.
CORE_CTE = f"""core AS ({_CORE_SELECT}
  LEFT JOIN l ON l.event_id = b.event_id
  LEFT JOIN g ON g.click_id = b.click_id
  LEFT JOIN d ON d.click_id = b.click_id
)"""

# Core rows as built at load time: side rows loaded by the browser row's hour.
CORE_INCREMENTAL_CTE = f"""core AS ({_CORE_SELECT}
  LEFT JOIN l ON l.event_id = b.event_id AND l.file_key_date <= b.file_key_date
  LEFT JOIN g ON g.click_id = b.click_id AND g.first_seen <= b.file_key_date
  LEFT JOIN d ON d.click_id = b.click_id AND d.first_seen <= b.file_key_date
)"""

_SESSION_WINDOW = """WINDOW w AS (PARTITION BY click_id ORDER BY event_timestamp, event_id,
    event_type, browser_name, browser_user_agent, browser_language, page_url,
    page_url_path, referer_url, referer_medium, utm_medium, utm_source, utm_content,
    utm_campaign, geo_country, geo_timezone, geo_region_name, ip_address, geo_latitude,
    geo_longitude, os, os_name, os_timezone, device_type, device_is_mobile,
    user_custom_id, user_domain_id, file_key_date)"""


def page_type_sql(col: str) -> str:
    return (
        f"CASE WHEN lower({col}) LIKE '/product_%' THEN 'product' "
        f"ELSE substr(lower({col}), 2) END"
    )


# Purchase detection steps over `core`.
PURCHASE_STEP_CTES = f"""
converting AS (
  SELECT * FROM core
  WHERE click_id IN (SELECT click_id FROM core WHERE page_url_path = '/confirmation')
),
next_page AS (
  SELECT *, lead(page_url_path, 1, '') OVER w AS next_step FROM converting
  {_SESSION_WINDOW}
),
classified AS (
  SELECT *, {page_type_sql('page_url_path')} AS cur_type,
            {page_type_sql('next_step')} AS next_type
  FROM next_page
),
funnel AS (
  SELECT * FROM classified
  WHERE (lower(page_url_path) LIKE '/product_%' AND next_step = '/cart')
     OR (lower(page_url_path) = '/cart' AND next_step = '/payment')
     OR (lower(page_url_path) = '/payment' AND next_step = '/confirmation')
     OR lower(page_url_path) = '/confirmation'
),
next_funnel AS (
  SELECT *, lead(next_type, 1, '') OVER w AS next_type_in_filt FROM funnel
  {_SESSION_WINDOW}
),
kept AS (
  SELECT * FROM next_funnel
  WHERE NOT (cur_type = 'cart' AND next_type = 'payment'
             AND next_type_in_filt IN ('payment', 'cart'))
),
second AS (
  SELECT *, lead(next_type, 2, '') OVER w AS next_type_in_filt_2 FROM kept
  {_SESSION_WINDOW}
),
flagged AS (
  SELECT * FROM (
    SELECT *, CASE
      WHEN cur_type = 'product' AND next_type = 'cart' AND next_type_in_filt = 'payment'
           AND next_type_in_filt_2 = 'confirmation' THEN 1
      WHEN cur_type = 'product' AND next_type = 'cart' AND next_type_in_filt <> ''
           AND next_type_in_filt_2 <> '' THEN 2
      ELSE 0 END AS fl_buy,
      row_number() OVER () AS row_ref
    FROM second
  ) WHERE fl_buy > 0 OR cur_type = 'confirmation'
),
confirmations AS (
  SELECT click_id, event_timestamp AS confirmation_time FROM flagged
  WHERE cur_type = 'confirmation'
),
matched AS (
  SELECT f.row_ref, any_value(f.event_id) AS event_id, f.click_id,
         any_value(f.event_timestamp) AS event_timestamp,
         any_value(f.page_url_path) AS page_url_path, any_value(f.fl_buy) AS fl_buy,
         any_value(f.page_url) AS page_url, any_value(f.device_type) AS device_type,
         any_value(f.device_is_mobile) AS device_is_mobile,
         any_value(f.browser_name) AS browser_name, any_value(f.utm_medium) AS utm_medium,
         any_value(f.utm_source) AS utm_source, any_value(f.utm_content) AS utm_content,
         any_value(f.utm_campaign) AS utm_campaign,
         any_value(f.user_custom_id) AS user_custom_id,
         min(c.confirmation_time) AS confirmation_time
  FROM flagged f
  JOIN confirmations c ON c.click_id = f.click_id AND c.confirmation_time > f.event_timestamp
  WHERE f.cur_type = 'product'
  GROUP BY f.row_ref, f.click_id
),
purchases AS (
  SELECT click_id, min(confirmation_time) AS confirmation_time, page_url, event_timestamp,
         device_type, device_is_mobile, browser_name, utm_medium, utm_source,
         utm_content, utm_campaign, user_custom_id
  FROM matched
  GROUP BY click_id, page_url, event_timestamp, device_type, device_is_mobile,
           browser_name, utm_medium, utm_source, utm_content, utm_campaign, user_custom_id
)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select


CORE_EVENTS_SQL = with_ctes(RAW_DEFAULTS_CTES, CORE_CTE, select="SELECT * FROM core")
CORE_EVENTS_INCREMENTAL_SQL = with_ctes(
    RAW_DEFAULTS_CTES, CORE_INCREMENTAL_CTE, select="SELECT * FROM core"
)

# Core rows that waited two load hours for their side rows.
CORE_EVENTS_STREAM_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    f"""core AS ({_CORE_SELECT}
  LEFT JOIN l ON l.event_id = b.event_id
    AND abs(date_diff('hour', l.file_key_date, b.file_key_date)) <= 2
  LEFT JOIN g ON g.click_id = b.click_id AND g.first_seen <= b.file_key_date + INTERVAL 2 HOUR
  LEFT JOIN d ON d.click_id = b.click_id AND d.first_seen <= b.file_key_date + INTERVAL 2 HOUR
)""",
    select="SELECT * FROM core",
)


def purchase_sql(select: str, ctes: tuple[str, ...] = ()) -> str:
    """A statement over the purchase steps of core rows (``purchases`` and the
    intermediate steps are available as named tables)."""
    return with_ctes(RAW_DEFAULTS_CTES, CORE_CTE, PURCHASE_STEP_CTES, *ctes, select=select)


PURCHASES_SQL = purchase_sql("SELECT * FROM purchases")

_ORDERS = "count(DISTINCT (click_id, confirmation_time))"
_BUYERS = "count(DISTINCT CASE WHEN user_custom_id <> '' THEN user_custom_id END)"

# Step tables of purchase detection, with their published columns.
CONVERTING_SESSIONS_SQL = purchase_sql("SELECT * FROM converting")
NEXT_PAGE_SQL = purchase_sql(
    "SELECT event_id, click_id, event_timestamp, page_url_path, next_step FROM next_page"
)
_CLASSIFIED = "event_id, click_id, event_timestamp, page_url_path, next_step, cur_type, next_type"
CLASSIFY_PAGES_SQL = purchase_sql(f"SELECT {_CLASSIFIED} FROM classified")
FUNNEL_STEPS_SQL = purchase_sql(f"SELECT {_CLASSIFIED} FROM funnel")
NEXT_FUNNEL_STEP_SQL = purchase_sql(f"SELECT {_CLASSIFIED}, next_type_in_filt FROM next_funnel")
DROP_ABANDONED_CHECKOUTS_SQL = purchase_sql(f"SELECT {_CLASSIFIED}, next_type_in_filt FROM kept")
SECOND_FUNNEL_STEP_SQL = purchase_sql(
    f"SELECT {_CLASSIFIED}, next_type_in_filt, next_type_in_filt_2 FROM second"
)
FLAG_PURCHASES_SQL = purchase_sql(
    "SELECT event_id, click_id, event_timestamp, page_url_path, cur_type, next_type,"
    " next_type_in_filt, next_type_in_filt_2, fl_buy FROM flagged"
)
CONFIRMATION_TIMES_SQL = purchase_sql("SELECT click_id, confirmation_time FROM confirmations")
MATCH_NEXT_CONFIRMATION_SQL = purchase_sql(
    "SELECT event_id, click_id, event_timestamp, page_url_path, fl_buy, confirmation_time"
    " FROM matched"
)
PURCHASES_BY_PRODUCT_SQL = purchase_sql(
    "SELECT click_id, min(confirmation_time) AS confirmation_time, page_url, device_type,"
    " device_is_mobile, browser_name, utm_medium, utm_source, utm_content, utm_campaign,"
    " user_custom_id FROM purchases GROUP BY ALL"
)

# Dashboard datasets.
FILTER_PURCHASES_SQL = purchase_sql(
    "SELECT * FROM purchases WHERE confirmation_time >= TIMESTAMP '2026-03-08 00:00:00'"
    " AND confirmation_time < TIMESTAMP '2026-03-22 00:00:00'"
    " AND browser_name IN ('Chrome', 'Safari') AND device_type = 'Mobile'"
    " AND utm_source IN ('searchly', 'friendbook')"
)
DASHBOARD_FILTERED_REPORT_SQL = purchase_sql(
    f"SELECT utm_source, count(*) AS items, {_ORDERS} AS orders, {_BUYERS} AS buyers"
    " FROM purchases WHERE confirmation_time >= TIMESTAMP '2026-03-08 00:00:00'"
    " AND confirmation_time < TIMESTAMP '2026-03-22 00:00:00'"
    " AND browser_name IN ('Chrome', 'Safari') AND device_type = 'Mobile'"
    " AND utm_source IN ('searchly', 'friendbook') GROUP BY utm_source"
)
KPI_SUMMARY_SQL = purchase_sql(
    f"SELECT count(*) AS items, {_ORDERS} AS orders, {_BUYERS} AS buyers,"
    " count(DISTINCT click_id) AS sessions,"
    f" CASE WHEN {_ORDERS} = 0 THEN NULL ELSE count(*) / {_ORDERS} END AS items_per_order"
    " FROM purchases"
)
SALES_BY_HOUR_SQL = purchase_sql(
    f"SELECT CAST(hour(confirmation_time) AS INTEGER) AS hour_of_day, {_ORDERS} AS orders"
    " FROM purchases GROUP BY 1"
)
ITEMS_BY_HOUR_SQL = purchase_sql(
    "SELECT date_trunc('hour', confirmation_time) AS hr, count(*) AS items"
    " FROM purchases GROUP BY 1"
)
TOP_PURCHASE_PAGES_SQL = purchase_sql(
    "SELECT CAST(row_number() OVER (ORDER BY items DESC, page_url) AS INTEGER) AS rank,"
    " page_url, items FROM (SELECT page_url, count(*) AS items FROM purchases GROUP BY 1)"
    " ORDER BY items DESC, page_url LIMIT 10"
)


def _items_and_orders(column: str) -> str:
    return purchase_sql(
        f"SELECT {column}, count(*) AS items, {_ORDERS} AS orders FROM purchases GROUP BY 1"
    )


PURCHASES_BY_SOURCE_SQL = _items_and_orders("utm_source")
PURCHASES_BY_CAMPAIGN_SQL = _items_and_orders("utm_campaign")
PURCHASES_BY_CONTENT_SQL = _items_and_orders("utm_content")
PURCHASES_BY_MEDIUM_SQL = _items_and_orders("utm_medium")
PURCHASES_BY_BROWSER_SQL = _items_and_orders("browser_name")
PURCHASES_BY_DEVICE_SQL = purchase_sql(
    f"SELECT device_type, count(*) AS items, {_ORDERS} AS orders, {_BUYERS} AS buyers"
    " FROM purchases GROUP BY 1"
)
BUYERS_BY_SOURCE_SQL = purchase_sql(
    "SELECT utm_source, count(DISTINCT user_custom_id) AS buyers FROM purchases"
    " WHERE user_custom_id <> '' GROUP BY 1"
)
BUYERS_BY_BROWSER_SQL = purchase_sql(
    "SELECT browser_name, buyers, buyers / sum(buyers) OVER () AS share FROM ("
    " SELECT browser_name, count(DISTINCT user_custom_id) AS buyers FROM purchases"
    " WHERE user_custom_id <> '' GROUP BY 1)"
)
_SECONDS = "(epoch_us(confirmation_time) - epoch_us(event_timestamp)) / 1000000.0"
TIME_TO_PURCHASE_SQL = purchase_sql(
    f"SELECT utm_source, count(*) AS items, avg({_SECONDS}) AS avg_seconds,"
    f" max({_SECONDS}) AS max_seconds FROM purchases GROUP BY 1"
)
BUYER_PURCHASE_HISTORY_SQL = purchase_sql(
    f"SELECT user_custom_id, {_ORDERS} AS orders, count(*) AS items,"
    " count(DISTINCT click_id) AS sessions, min(confirmation_time) AS first_purchase,"
    " max(confirmation_time) AS last_purchase FROM purchases WHERE user_custom_id <> ''"
    " GROUP BY 1"
)

# Marts and monitoring.
HOURLY_EVENTS_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    CORE_CTE,
    select="SELECT date_trunc('hour', event_timestamp) AS hr, count(*) AS cnt FROM core GROUP BY 1",
)
EVENTS_TIMELINE_SQL = HOURLY_EVENTS_SQL + " ORDER BY hr"
RAW_MONITORING_SQL = """
SELECT file_key_date, table_name, count(*) AS cnt FROM (
  SELECT file_key_date, 'raw_browser_events' AS table_name FROM raw_browser_events
  UNION ALL SELECT file_key_date, 'raw_device_events' FROM raw_device_events
  UNION ALL SELECT file_key_date, 'raw_geo_events' FROM raw_geo_events
  UNION ALL SELECT file_key_date, 'raw_location_events' FROM raw_location_events
) GROUP BY 1, 2 ORDER BY 1, 2"""

# Core building blocks.
DEDUPE_GEO_SQL = with_ctes(RAW_DEFAULTS_CTES, select="SELECT * EXCLUDE (first_seen) FROM g")
DEDUPE_DEVICE_SQL = with_ctes(RAW_DEFAULTS_CTES, select="SELECT * EXCLUDE (first_seen) FROM d")
JOIN_LOCATION_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    select="SELECT b.event_id, b.event_timestamp, b.click_id,"
    " coalesce(l.page_url, '') AS page_url, coalesce(l.page_url_path, '') AS page_url_path,"
    " coalesce(l.referer_url, '') AS referer_url,"
    " coalesce(l.referer_medium, '') AS referer_medium,"
    " coalesce(l.utm_medium, '') AS utm_medium, coalesce(l.utm_source, '') AS utm_source,"
    " coalesce(l.utm_content, '') AS utm_content,"
    " coalesce(l.utm_campaign, '') AS utm_campaign, b.file_key_date"
    " FROM b LEFT JOIN l ON l.event_id = b.event_id",
)
JOIN_GEO_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    select="SELECT b.event_id, b.click_id, coalesce(g.geo_country, '') AS geo_country,"
    " coalesce(g.geo_timezone, '') AS geo_timezone,"
    " coalesce(g.geo_region_name, '') AS geo_region_name,"
    " coalesce(g.ip_address, '0.0.0.0') AS ip_address,"
    " coalesce(g.geo_latitude, 0.0) AS geo_latitude,"
    " coalesce(g.geo_longitude, 0.0) AS geo_longitude, b.file_key_date"
    " FROM b LEFT JOIN g ON g.click_id = b.click_id",
)
JOIN_DEVICE_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    select="SELECT b.event_id, b.click_id, coalesce(d.os, '') AS os,"
    " coalesce(d.os_name, '') AS os_name, coalesce(d.os_timezone, '') AS os_timezone,"
    " coalesce(d.device_type, '') AS device_type,"
    " coalesce(d.device_is_mobile, 0) AS device_is_mobile,"
    " coalesce(d.user_custom_id, '') AS user_custom_id,"
    " coalesce(d.user_domain_id, '') AS user_domain_id, b.file_key_date"
    " FROM b LEFT JOIN d ON d.click_id = b.click_id",
)
SCAN_RAW_HOURS_SQL = (
    "SELECT * FROM raw_browser_events WHERE file_key_date >= TIMESTAMP '2026-03-10 00:00:00'"
    " AND file_key_date < TIMESTAMP '2026-03-11 00:00:00'"
)

# Data quality.
SESSION_SUMMARY_SQL = """
SELECT click_id, count(DISTINCT event_id) AS views, count(*) AS rows,
       min(event_timestamp) AS first_view, max(event_timestamp) AS last_view,
       count(DISTINCT file_key_date) AS load_hours,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0
         AS duration_seconds
FROM raw_browser_events GROUP BY click_id"""
DUPLICATE_EVENTS_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT file_key_date) AS load_hours,
       count(DISTINCT (event_id, event_timestamp, event_type, click_id, browser_name,
                       browser_user_agent, browser_language, file_key_date)) = 1 AS exact
FROM raw_browser_events GROUP BY event_id HAVING count(*) > 1"""
LATE_ARRIVALS_SQL = """
SELECT file_key_date, count(*) AS rows,
       count(*) FILTER (WHERE event_timestamp < file_key_date - INTERVAL 1 HOUR) AS late_rows,
       max((epoch_us(file_key_date) - epoch_us(event_timestamp)) / 3600000000.0)
         AS max_delay_hours
FROM raw_browser_events GROUP BY file_key_date"""
CONFLICTING_SESSION_ATTRIBUTES_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    select="""
SELECT coalesce(gv.click_id, dv.click_id) AS click_id,
       coalesce(gv.n, 0) AS geo_variants, coalesce(dv.n, 0) AS device_variants,
       greatest(coalesce(gv.n, 0), 1) * greatest(coalesce(dv.n, 0), 1) AS fan_out
FROM (SELECT click_id, count(*) AS n FROM g GROUP BY 1) gv
FULL JOIN (SELECT click_id, count(*) AS n FROM d GROUP BY 1) dv ON gv.click_id = dv.click_id
WHERE coalesce(gv.n, 0) > 1 OR coalesce(dv.n, 0) > 1""",
)
ORPHAN_SIDE_ROWS_SQL = """
SELECT 'raw_location_events' AS table_name,
       count(*) FILTER (WHERE event_id NOT IN (SELECT event_id FROM raw_browser_events))
         AS orphan_rows,
       count(*) AS total_rows
FROM raw_location_events
UNION ALL
SELECT 'raw_geo_events',
       count(*) FILTER (WHERE click_id NOT IN (SELECT click_id FROM raw_browser_events)),
       count(*)
FROM raw_geo_events
UNION ALL
SELECT 'raw_device_events',
       count(*) FILTER (WHERE click_id NOT IN (SELECT click_id FROM raw_browser_events)),
       count(*)
FROM raw_device_events"""

# Path analysis.
PAGE_TRANSITIONS_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    CORE_CTE,
    select=f"""
SELECT {page_type_sql('page_url_path')} AS from_type, {page_type_sql('nxt')} AS to_type,
       count(*) AS transitions
FROM (SELECT page_url_path, lead(page_url_path, 1, '') OVER w AS nxt FROM core
      {_SESSION_WINDOW})
GROUP BY 1, 2""",
)
_VIEWS = """
views AS (
  SELECT br.event_id, br.click_id, br.event_timestamp,
         coalesce(lo.page_url_path, '') AS page_url_path
  FROM raw_browser_events br JOIN raw_location_events lo ON lo.event_id = br.event_id
)"""
FUNNEL_CONVERSION_SQL = with_ctes(
    _VIEWS,
    select=f"""
SELECT s.stage_order, s.stage, count(DISTINCT v.click_id) AS sessions
FROM (VALUES (1, 'product'), (2, 'cart'), (3, 'payment'), (4, 'confirmation'))
       s(stage_order, stage)
LEFT JOIN views v ON {page_type_sql('v.page_url_path')} = s.stage AND v.click_id <> ''
GROUP BY 1, 2""",
)
ABANDONED_CARTS_SQL = with_ctes(
    _VIEWS,
    select="""
SELECT click_id,
       count(DISTINCT event_id) FILTER (WHERE lower(page_url_path) = '/cart') AS cart_views,
       max(event_timestamp) FILTER (WHERE lower(page_url_path) = '/cart') AS last_cart_at
FROM views WHERE click_id <> ''
GROUP BY click_id
HAVING count(*) FILTER (WHERE lower(page_url_path) = '/cart') > 0
   AND count(*) FILTER (WHERE lower(page_url_path) = '/confirmation') = 0""",
)

# Maintenance jobs.  `restricted` limits the four raw tables to load hours
# before a split hour, the state an hourly run starts from.
SPLIT_HOUR_LITERAL = "TIMESTAMP '2026-03-20 00:00:00'"


def restricted(sql: str, where: str) -> str:
    """``sql`` with every raw table replaced by its rows satisfying ``where``."""
    for table in ("raw_browser_events", "raw_location_events", "raw_geo_events", "raw_device_events"):
        sql = sql.replace(f"FROM {table}\n", f"FROM (SELECT * FROM {table} WHERE {where})\n")
    return sql


_OLD_PURCHASES = restricted(PURCHASES_SQL, f"file_key_date < {SPLIT_HOUR_LITERAL}")
_KEY_MATCH = "n.click_id = o.click_id AND n.event_timestamp = o.event_timestamp"

UPSERT_ROWS_SQL = f"""
SELECT * FROM ({_OLD_PURCHASES}) o
WHERE NOT EXISTS (SELECT 1 FROM ({PURCHASES_SQL}) n WHERE {_KEY_MATCH})
UNION ALL
SELECT * FROM ({PURCHASES_SQL})"""

_TOUCHED = (
    "SELECT click_id FROM raw_browser_events"
    f" WHERE file_key_date >= {SPLIT_HOUR_LITERAL}"
)
_NEW_PURCHASES = f"SELECT * FROM ({PURCHASES_SQL}) WHERE click_id IN ({_TOUCHED})"
PURCHASES_INCREMENTAL_SQL = f"""
SELECT * FROM ({_OLD_PURCHASES}) o
WHERE NOT EXISTS (SELECT 1 FROM ({_NEW_PURCHASES}) n WHERE {_KEY_MATCH})
UNION ALL
{_NEW_PURCHASES}"""
PURCHASES_INCREMENTAL_RETRACT_SQL = PURCHASES_SQL
HOURLY_EVENTS_INCREMENTAL_SQL = HOURLY_EVENTS_SQL
PURCHASES_OVER_LOAD_TIME_CORE_SQL = with_ctes(
    RAW_DEFAULTS_CTES, CORE_INCREMENTAL_CTE, PURCHASE_STEP_CTES, select="SELECT * FROM purchases"
)
WRITE_CORE_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    CORE_INCREMENTAL_CTE,
    select="SELECT file_key_date, count(*) AS rows FROM core GROUP BY 1",
)
REFRESH_MARTS_SQL = f"""
SELECT 'purchases' AS mart, (SELECT count(*) FROM ({PURCHASES_SQL})) AS rows
UNION ALL SELECT 'purchases_by_product', (SELECT count(*) FROM ({PURCHASES_BY_PRODUCT_SQL}))
UNION ALL SELECT 'hourly_events', (SELECT count(*) FROM ({HOURLY_EVENTS_SQL}))
UNION ALL SELECT 'raw_monitoring', (SELECT count(*) FROM ({RAW_MONITORING_SQL}))"""

# Streams: their final tables equal these batch statements.
HOURLY_EVENTS_STREAM_SQL = """
SELECT date_trunc('hour', event_timestamp) AS hr, count(*) AS cnt
FROM raw_browser_events GROUP BY 1"""
RAW_MONITORING_STREAM_SQL = RAW_MONITORING_SQL
SLIDING_HOUR_EVENTS_SQL = """
SELECT s AS window_start, s + INTERVAL 1 HOUR AS window_end, count(*) AS cnt
FROM (
  SELECT unnest([b, b - INTERVAL 15 MINUTE, b - INTERVAL 30 MINUTE, b - INTERVAL 45 MINUTE]) AS s
  FROM (SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) AS b FROM raw_browser_events)
) GROUP BY 1"""
SESSION_INACTIVITY_WINDOWS_SQL = """
SELECT click_id, min(event_timestamp) AS window_start,
       max(event_timestamp) + INTERVAL 30 MINUTE AS window_end,
       count(DISTINCT event_id) AS views
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_timestamp) - epoch_us(prev) > 1800000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY click_id ORDER BY event_timestamp, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS w
  FROM (
    SELECT click_id, event_id, event_timestamp,
           lag(event_timestamp) OVER (PARTITION BY click_id ORDER BY event_timestamp, event_id) AS prev
    FROM raw_browser_events WHERE click_id <> ''
  )
) GROUP BY click_id, w"""
PURCHASES_STREAM_SQL = PURCHASES_SQL

# The stricter documented purchase rule.
PURCHASES_STRICT_SQL = with_ctes(
    RAW_DEFAULTS_CTES,
    CORE_CTE,
    f"""
ordered AS (
  SELECT *, lower(page_url_path) AS lp,
         lead(page_url_path, 1, '') OVER w AS n1,
         lead(lower(page_url_path), 1, '') OVER w AS n1l,
         lead(lower(page_url_path), 2, '') OVER w AS n2l,
         lead(event_timestamp, 2) OVER w AS t2,
         row_number() OVER w AS pos
  FROM core
  {_SESSION_WINDOW}
)""",
    """
checkouts AS (
  SELECT click_id, pos, t2 AS checkout_time FROM ordered
  WHERE lp = '/cart' AND n1l = '/payment' AND n2l = '/confirmation'
)""",
    f"""
bought AS (
  SELECT o.*, (SELECT arg_min(c.checkout_time, c.pos) FROM checkouts c
               WHERE c.click_id = o.click_id AND c.pos > o.pos) AS confirmation_time
  FROM ordered o
  WHERE {page_type_sql('o.page_url_path')} = 'product' AND o.n1 = '/cart'
)""",
    select="""
SELECT click_id, min(confirmation_time) AS confirmation_time, page_url, event_timestamp,
       device_type, device_is_mobile, browser_name, utm_medium, utm_source, utm_content,
       utm_campaign, user_custom_id
FROM bought WHERE confirmation_time IS NOT NULL
GROUP BY click_id, page_url, event_timestamp, device_type, device_is_mobile, browser_name,
         utm_medium, utm_source, utm_content, utm_campaign, user_custom_id""",
)

# Ingestion.  A valid archive path: base, zero-padded year, month, day and
# hour folders, then a file name of letters, digits, '_' and '.'.
_PATH = r"'^(.*?)/year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/([A-Za-z0-9_.]+)$'"


def _path_hour(col: str) -> str:
    parts = " || ".join(
        [f"regexp_extract({col}, {_PATH}, 2)", "'-'", f"regexp_extract({col}, {_PATH}, 3)", "'-'",
         f"regexp_extract({col}, {_PATH}, 4)", "' '", f"regexp_extract({col}, {_PATH}, 5)"]
    )
    return f"CASE WHEN regexp_matches({col}, {_PATH}) THEN try_strptime({parts}, '%Y-%m-%d %H') END"


def _route(col: str) -> str:
    return (
        f"CASE WHEN contains({col}, 'browser_events') THEN 'raw_browser_events'"
        f" WHEN contains({col}, 'device_events') THEN 'raw_device_events'"
        f" WHEN contains({col}, 'geo_events') THEN 'raw_geo_events'"
        f" WHEN contains({col}, 'location_events') THEN 'raw_location_events' END"
    )


_IS_OBJECT = "(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"
_FEED_DAY = "TIMESTAMP '2026-03-31 00:00:00'"
_FEED_DAY_LAST = "TIMESTAMP '2026-03-31 23:00:00'"

PARSE_PARTITION_PATH_SQL = f"""
SELECT archive_path, regexp_matches(archive_path, {_PATH}) AS valid,
       CASE WHEN regexp_matches(archive_path, {_PATH})
            THEN regexp_extract(archive_path, {_PATH}, 6) END AS file_name,
       {_path_hour('archive_path')} AS load_hour
FROM (SELECT DISTINCT archive_path FROM feed_archives)"""
ROUTE_FEED_SQL = f"""
SELECT archive_path, member, {_route('member')} AS table_name
FROM (SELECT DISTINCT archive_path, member FROM feed_archives)"""
_MANIFEST_CTE = f"""
manifest AS (
  SELECT base, hour, feed,
         base || '/year=' || strftime(hour, '%Y') || '/month=' || strftime(hour, '%m')
           || '/day=' || strftime(hour, '%d') || '/hour=' || strftime(hour, '%H')
           || '/' || feed || '_events.jsonl.zip' AS archive_path
  FROM (SELECT DISTINCT split_part(archive_path, '/year=', 1) AS base FROM feed_archives
        WHERE contains(archive_path, '/year=')) b
  CROSS JOIN generate_series({_FEED_DAY}, {_FEED_DAY_LAST}, INTERVAL 1 HOUR) t(hour)
  CROSS JOIN (VALUES ('browser'), ('device'), ('geo'), ('location')) f(feed)
)"""
HOURLY_MANIFEST_SQL = with_ctes(_MANIFEST_CTE, select="SELECT * FROM manifest")
MISSING_FILES_SQL = with_ctes(
    _MANIFEST_CTE,
    select="SELECT base, hour, feed FROM manifest"
    " WHERE archive_path NOT IN (SELECT archive_path FROM feed_archives)",
)
FILE_ROW_COUNTS_SQL = f"""
SELECT a.archive_path, a.member, {_path_hour('a.archive_path')} AS load_hour,
       coalesce(n.line_count, 0) AS line_count
FROM (SELECT DISTINCT archive_path, member FROM feed_archives) a
LEFT JOIN (SELECT archive_path, member, count(*) AS line_count FROM feed_lines GROUP BY 1, 2) n
  ON n.archive_path = a.archive_path AND n.member = a.member"""
STAMP_LOAD_HOUR_SQL = f"""
SELECT archive_path, member, line_no, json_extract_string(line, '$.file_key_date') AS record_hour,
       {_path_hour('archive_path')} AS file_key_date
FROM feed_lines WHERE {_path_hour('archive_path')} IS NOT NULL AND {_IS_OBJECT}"""
QUARANTINE_BAD_LINES_SQL = f"""
SELECT * FROM (
  SELECT archive_path, member, line_no,
         CASE WHEN {_path_hour('archive_path')} IS NULL THEN 'bad_path'
              WHEN {_route('member')} IS NULL THEN 'unknown_feed'
              WHEN trim(line) = '' THEN 'blank'
              WHEN NOT {_IS_OBJECT} THEN 'malformed' END AS reason
  FROM feed_lines
) WHERE reason IS NOT NULL"""


def _text(field: str) -> str:
    return f"json_extract_string(line, '$.{field}')"


PARSE_FEED_SQL = f"""
SELECT coalesce({_text('click_id')}, '') AS click_id,
       coalesce({_text('geo_country')}, '') AS geo_country,
       coalesce({_text('geo_timezone')}, '') AS geo_timezone,
       coalesce({_text('geo_region_name')}, '') AS geo_region_name,
       coalesce({_text('ip_address')}, '0.0.0.0') AS ip_address,
       coalesce(TRY_CAST(trim({_text('geo_latitude')}) AS DOUBLE), 0.0) AS geo_latitude,
       coalesce(TRY_CAST(trim({_text('geo_longitude')}) AS DOUBLE), 0.0) AS geo_longitude,
       {_path_hour('archive_path')} AS file_key_date
FROM feed_lines
WHERE {_path_hour('archive_path')} IS NOT NULL AND contains(member, 'geo_events')
  AND trim(line) <> '' AND {_IS_OBJECT}"""

# Lines of ready hours: all four archives present, every line a JSON object
# and every member of a known feed.
_READY_CTES = _MANIFEST_CTE + f""",
expected_lines AS (
  SELECT m.base, m.hour, l.member, l.line FROM feed_lines l
  JOIN manifest m ON m.archive_path = l.archive_path
),
expected_members AS (
  SELECT m.base, m.hour, a.member FROM feed_archives a
  JOIN manifest m ON m.archive_path = a.archive_path
),
not_ready AS (
  SELECT base, hour FROM manifest WHERE archive_path NOT IN (SELECT archive_path FROM feed_archives)
  UNION SELECT base, hour FROM expected_lines WHERE trim(line) = '' OR NOT {_IS_OBJECT}
  UNION SELECT base, hour FROM expected_members WHERE {_route('member')} IS NULL
),
ready AS (SELECT DISTINCT base, hour FROM manifest EXCEPT SELECT base, hour FROM not_ready),
loaded AS (
  SELECT e.hour AS file_key_date, {_route('e.member')} AS table_name, count(*) AS cnt
  FROM expected_lines e JOIN ready r ON r.base = e.base AND r.hour = e.hour
  GROUP BY 1, 2
)"""
LOAD_RAW_HOURS_SQL = with_ctes(_READY_CTES, select="SELECT * FROM loaded WHERE cnt > 0")
RECONCILE_LOAD_SQL = with_ctes(
    _READY_CTES,
    select="""
SELECT h.hour AS file_key_date, t.table_name, coalesce(l.cnt, 0) AS expected,
       coalesce(l.cnt, 0) AS loaded, 0 AS diff
FROM (SELECT DISTINCT hour FROM ready) h
CROSS JOIN (VALUES ('raw_browser_events'), ('raw_device_events'), ('raw_geo_events'),
                   ('raw_location_events')) t(table_name)
LEFT JOIN loaded l ON l.file_key_date = h.hour AND l.table_name = t.table_name""",
)
_RAW_COUNTS = """
  SELECT file_key_date, 'raw_browser_events' AS table_name, count(*) AS cnt FROM raw_browser_events GROUP BY 1
  UNION ALL SELECT file_key_date, 'raw_device_events', count(*) FROM raw_device_events GROUP BY 1
  UNION ALL SELECT file_key_date, 'raw_geo_events', count(*) FROM raw_geo_events GROUP BY 1
  UNION ALL SELECT file_key_date, 'raw_location_events', count(*) FROM raw_location_events GROUP BY 1"""
APPEND_RAW_SQL = with_ctes(
    _READY_CTES,
    select=f"""
SELECT file_key_date, table_name, sum(cnt) AS cnt FROM (
  {_RAW_COUNTS}
  UNION ALL SELECT file_key_date, table_name, cnt FROM loaded
) GROUP BY 1, 2 HAVING sum(cnt) > 0""",
)
RELOAD_HOURS_SQL = with_ctes(
    _READY_CTES,
    select=f"""
SELECT file_key_date, table_name, sum(cnt) AS cnt FROM (
  {_RAW_COUNTS}
  UNION ALL SELECT file_key_date, table_name, cnt FROM loaded
) WHERE file_key_date >= {_FEED_DAY} AND file_key_date < {_FEED_DAY} + INTERVAL 1 DAY
GROUP BY 1, 2 HAVING sum(cnt) > 0""",
)

SESSION_FUNNEL_PATHS_SQL = f"""
WITH views AS (
  SELECT br.click_id, br.event_timestamp, br.event_id, coalesce(lo.page_url_path, '') AS page_url_path,
         coalesce(lo.utm_source, '') AS utm_source
  FROM raw_browser_events br JOIN raw_location_events lo ON lo.event_id = br.event_id
  WHERE br.click_id <> '' AND lo.page_url_path <> ''
), typed AS (
  SELECT *, {page_type_sql('page_url_path')} AS type,
         row_number() OVER (PARTITION BY click_id ORDER BY event_timestamp, event_id, page_url_path, utm_source) AS n
  FROM views
), steps AS (
  SELECT *, lag(type) OVER (PARTITION BY click_id ORDER BY n) IS DISTINCT FROM type AS starts FROM typed
), numbered AS (
  SELECT *, count(*) FILTER (WHERE type = 'confirmation') OVER (
              PARTITION BY click_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS path_no
  FROM steps WHERE starts
), session_paths AS (
  SELECT click_id, string_agg(type, ' > ' ORDER BY n) AS path
  FROM numbered GROUP BY click_id, path_no HAVING bool_or(type = 'confirmation')
), sources AS (
  SELECT click_id, coalesce(first(utm_source ORDER BY n) FILTER (WHERE utm_source <> ''), '') AS utm_source
  FROM typed GROUP BY click_id
)
SELECT utm_source, path, count(*) AS times, count(DISTINCT click_id) AS sessions,
       row_number() OVER (PARTITION BY utm_source ORDER BY count(*) DESC, path) AS rank
FROM session_paths JOIN sources USING (click_id) GROUP BY utm_source, path"""

ORDER_ATTRIBUTION_SQL = f"""
WITH orders AS (
  SELECT DISTINCT click_id, confirmation_time FROM ({PURCHASES_SQL}) WHERE click_id <> ''
), users AS (
  SELECT click_id, min(user_domain_id) AS user_id FROM raw_device_events WHERE user_domain_id <> '' GROUP BY click_id
), touches AS (
  SELECT br.click_id, min((br.event_timestamp, br.event_id, lo.utm_source)) AS t
  FROM raw_browser_events br JOIN raw_location_events lo ON lo.event_id = br.event_id
  WHERE br.click_id <> '' AND lo.utm_source <> '' GROUP BY br.click_id
), user_touches AS (
  SELECT click_id, t[1] AS at, t[3] AS utm_source, coalesce('user ' || user_id, 'session ' || click_id) AS person
  FROM touches LEFT JOIN users USING (click_id)
), user_orders AS (
  SELECT click_id, confirmation_time, coalesce('user ' || user_id, 'session ' || click_id) AS person
  FROM orders LEFT JOIN users USING (click_id)
), pairs AS (
  SELECT o.click_id, o.confirmation_time, coalesce(t.utm_source, '') AS utm_source,
         row_number() OVER (PARTITION BY o.click_id, o.confirmation_time ORDER BY t.at, t.click_id) AS n,
         count(*) OVER (PARTITION BY o.click_id, o.confirmation_time) AS touches
  FROM user_orders o LEFT JOIN user_touches t ON t.person = o.person AND t.at <= o.confirmation_time
)
SELECT utm_source, count(*) FILTER (WHERE n = 1) AS first_touch_orders,
       count(*) FILTER (WHERE n = touches) AS last_touch_orders, sum(1.0::DOUBLE / touches) AS linear_orders
FROM pairs GROUP BY utm_source"""

WEEKLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT de.user_domain_id, date_trunc('week', br.event_timestamp)::DATE AS week
  FROM raw_browser_events br JOIN raw_device_events de ON de.click_id = br.click_id
  WHERE br.click_id <> '' AND de.user_domain_id <> ''
), users AS (
  SELECT user_domain_id, min(week) AS cohort_week FROM active GROUP BY user_domain_id
), cohorts AS (
  SELECT cohort_week, count(*) AS cohort_users FROM users GROUP BY cohort_week
), weeks AS (
  SELECT cohort_week, cohort_users, unnest(range(0, (
           (SELECT date_trunc('week', max(event_timestamp))::DATE FROM raw_browser_events) - cohort_week) // 7 + 1
         ))::INT AS week_no
  FROM cohorts
)
SELECT cohort_week, week_no, cohort_users, count(user_domain_id) AS active_users,
       count(user_domain_id) / cohort_users AS retention
FROM weeks LEFT JOIN (
  SELECT user_domain_id, cohort_week, ((week - cohort_week) // 7)::INT AS week_no FROM active JOIN users USING (user_domain_id)
) USING (cohort_week, week_no)
GROUP BY cohort_week, week_no, cohort_users"""

# People: everything that chains of device rows link.
USER_IDENTITIES_SQL = """
WITH RECURSIVE named AS (
  SELECT row_number() OVER () AS r, * FROM (
    SELECT DISTINCT user_domain_id, user_custom_id, click_id FROM raw_device_events)
),
node AS (
  SELECT r, 0 AS rank, 'user_domain_id' AS kind, user_domain_id AS value FROM named WHERE user_domain_id <> ''
  UNION ALL SELECT r, 1, 'user_custom_id', user_custom_id FROM named WHERE user_custom_id <> ''
  UNION ALL SELECT r, 2, 'click_id', click_id FROM named WHERE click_id <> ''
),
link AS (
  SELECT DISTINCT x.rank AS a_rank, x.value AS a, y.rank AS b_rank, y.value AS b
  FROM node x JOIN node y ON x.r = y.r
),
reach AS (
  SELECT a_rank, a, b_rank, b FROM link
  UNION
  SELECT reach.a_rank, reach.a, link.b_rank, link.b
  FROM reach JOIN link ON link.a_rank = reach.b_rank AND link.a = reach.b
)
SELECT ['user_domain_id', 'user_custom_id', 'click_id'][a_rank + 1] AS kind, a AS value,
       arg_min(b, (b_rank, b)) AS person_id, count(*) FILTER (WHERE b_rank = 2) AS sessions
FROM reach GROUP BY a_rank, a
"""

# Corrections of the warehouse.
_COPIES_OF_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, file_key_date, n FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)"
    for table in ("raw_browser_events", "raw_location_events", "raw_geo_events", "raw_device_events")
)
REPAIR_REPEATED_LOADS_SQL = f"""
WITH hours AS (
  SELECT table_name, file_key_date, list_reduce(list(n), lambda x, y: gcd(x, y)) AS times_loaded, sum(n) AS total
  FROM ({_COPIES_OF_ROWS}) GROUP BY table_name, file_key_date
)
SELECT table_name, file_key_date, times_loaded::BIGINT AS times_loaded, total::BIGINT AS rows_before,
       (total // times_loaded)::BIGINT AS rows_after
FROM hours WHERE times_loaded > 1"""

_ROWS_BY_TABLE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {rows}) AS n"
    for name, rows in {
        "raw_browser_events": "raw_browser_events",
        "raw_location_events": "raw_location_events",
        "raw_geo_events": "raw_geo_events",
        "raw_device_events": "raw_device_events",
        "core_events": f"({CORE_EVENTS_SQL})",
        "purchases": f"({PURCHASES_SQL})",
        "hourly_events": f"({HOURLY_EVENTS_SQL})",
    }.items()
)
# The inner tables hide the delivered ones of the same name.
ERASE_USERS_SQL = f"""
WITH asked AS (
  SELECT * FROM raw_device_events WHERE lower(user_custom_id) LIKE '%@inbox.example'
), users AS (
  SELECT DISTINCT user_domain_id FROM asked WHERE user_domain_id <> ''
), theirs AS (
  SELECT * FROM asked UNION ALL SELECT * FROM raw_device_events WHERE user_domain_id IN (SELECT * FROM users)
), sessions AS (
  SELECT DISTINCT click_id FROM theirs WHERE click_id <> ''
), before AS ({_ROWS_BY_TABLE}), after AS (
  WITH raw_browser_events AS (
    SELECT * FROM main.raw_browser_events WHERE click_id NOT IN (SELECT * FROM sessions)
  ), raw_location_events AS (
    SELECT * FROM main.raw_location_events
    WHERE event_id NOT IN (SELECT event_id FROM main.raw_browser_events WHERE click_id IN (SELECT * FROM sessions))
       OR event_id IN (SELECT event_id FROM raw_browser_events)
  ), raw_geo_events AS (
    SELECT * FROM main.raw_geo_events WHERE click_id NOT IN (SELECT * FROM sessions)
  ), raw_device_events AS (
    SELECT * FROM main.raw_device_events
    WHERE click_id NOT IN (SELECT * FROM sessions) AND user_domain_id NOT IN (SELECT * FROM users)
      AND NOT coalesce(lower(user_custom_id) LIKE '%@inbox.example', false)
  )
  {_ROWS_BY_TABLE}
)
SELECT table_name, before.n AS rows_before, after.n AS rows_after FROM before JOIN after USING (table_name)"""

# Carts of known shoppers, by e-mail over all their sessions.
CART_REMINDERS_SQL = """
WITH views AS (
  SELECT DISTINCT br.click_id, br.event_timestamp, br.event_id, coalesce(lo.page_url_path, '') AS path
  FROM raw_browser_events br JOIN raw_location_events lo ON lo.event_id = br.event_id WHERE br.click_id <> ''
), typed AS (
  SELECT *, CASE WHEN lower(path) LIKE '/product_%' THEN 'product' ELSE substr(lower(path), 2) END AS kind FROM views
), steps AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(event_timestamp) OVER w AS added_at FROM typed
  WINDOW w AS (PARTITION BY click_id ORDER BY event_timestamp, event_id, path)
), shoppers AS (
  SELECT DISTINCT click_id, user_custom_id FROM raw_device_events WHERE user_custom_id <> ''
), confirmed AS (
  SELECT user_custom_id, event_timestamp AS bought_at FROM typed JOIN shoppers USING (click_id) WHERE kind = 'confirmation'
)
SELECT DISTINCT user_custom_id, lower(path) AS product, added_at FROM steps JOIN shoppers s USING (click_id)
WHERE kind = 'product' AND next_kind = 'cart'
  AND added_at + INTERVAL 24 HOUR <= (SELECT max(event_timestamp) FROM raw_browser_events)
  AND NOT EXISTS (FROM confirmed c WHERE c.user_custom_id = s.user_custom_id AND c.bought_at > added_at
                    AND c.bought_at <= added_at + INTERVAL 24 HOUR)"""
