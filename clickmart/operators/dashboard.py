"""Dashboard datasets over the purchase mart.

An *item* is a purchase row, an *order* a distinct ``(click_id,
confirmation_time)`` and a *buyer* a distinct non-empty ``user_custom_id``.
Values compare exactly: ``cpc`` and ``CPC`` are different sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.times import hour_of, ntz, seconds_between


def items() -> Column:
    return F.count(F.lit(1)).alias("items")


def orders() -> Column:
    return F.count_distinct(F.col("click_id"), F.col("confirmation_time")).alias("orders")


def buyers() -> Column:
    buyer = F.when(F.col("user_custom_id") != "", F.col("user_custom_id"))
    return F.count_distinct(buyer).alias("buyers")


def filter_purchases(
    p: DataFrame,
    start: str | None = None,
    end: str | None = None,
    browsers: Sequence[str] | None = None,
    devices: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Purchases confirmed in ``[start, end)`` on the chosen browsers, device
    types and sources; an argument left as None does not filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("confirmation_time") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("confirmation_time") < ntz(end))
    for col, values in (("browser_name", browsers), ("device_type", devices), ("utm_source", sources)):
        if values is not None:
            cond = cond & F.col(col).isin(list(values))
    return p.filter(cond)


def kpi_summary(p: DataFrame) -> DataFrame:
    """Overall indicators: items, orders, buyers, sessions and items per order."""
    return p.agg(
        items(), orders(), buyers(), F.count_distinct("click_id").alias("sessions")
    ).withColumn(
        "items_per_order", F.try_divide(F.col("items").cast("double"), F.col("orders").cast("double"))
    )


def sales_by_hour(p: DataFrame, grain: str = "hour_of_day") -> DataFrame:
    """Orders per hour of the day of their confirmation, over all days
    (``grain="hour_of_day"``), or per calendar hour (``grain="hour"``)."""
    if grain == "hour":
        return p.groupBy(hour_of("confirmation_time").alias("hr")).agg(orders())
    if grain != "hour_of_day":
        raise ValueError(f"unknown grain {grain!r}")
    return p.groupBy(F.hour("confirmation_time").cast("int").alias("hour_of_day")).agg(orders())


def items_by_hour(p: DataFrame) -> DataFrame:
    """Items per calendar hour of confirmation."""
    return p.groupBy(hour_of("confirmation_time").alias("hr")).agg(items())


def top_purchase_pages(p: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with most items, ties broken by URL."""
    top = (
        p.groupBy("page_url")
        .agg(items())
        .orderBy(F.col("items").desc(), F.col("page_url").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("items").desc(), F.col("page_url").asc()))
    return top.select(rank.cast("int").alias("rank"), "page_url", "items")


def items_and_orders_by(p: DataFrame, column: str) -> DataFrame:
    """Items and orders per value of ``column`` (source, campaign, ...)."""
    return p.groupBy(column).agg(items(), orders())


def purchases_by_device(p: DataFrame) -> DataFrame:
    return p.groupBy("device_type").agg(items(), orders(), buyers())


def buyers_by(p: DataFrame, column: str) -> DataFrame:
    """Buyers per value of ``column``; values without a buyer are left out."""
    return (
        p.filter(F.col("user_custom_id") != "")
        .groupBy(column)
        .agg(F.count_distinct("user_custom_id").alias("buyers"))
    )


def buyers_by_browser(p: DataFrame) -> DataFrame:
    """Buyers per browser with each slice's share of the pie."""
    per_browser = buyers_by(p, "browser_name")
    # The window runs over the aggregated result: one row per browser.
    total = F.sum("buyers").over(Window.partitionBy())
    return per_browser.withColumn("share", F.col("buyers").cast("double") / total)


def time_to_purchase(p: DataFrame) -> DataFrame:
    """Seconds from product view to confirmation, per acquisition source."""
    seconds = seconds_between("event_timestamp", "confirmation_time")
    return p.groupBy("utm_source").agg(
        items(), F.avg(seconds).alias("avg_seconds"), F.max(seconds).alias("max_seconds")
    )


def buyer_purchase_history(p: DataFrame) -> DataFrame:
    """Orders, items, sessions and first and last purchase per buyer."""
    return (
        p.filter(F.col("user_custom_id") != "")
        .groupBy("user_custom_id")
        .agg(
            orders(),
            items(),
            F.count_distinct("click_id").alias("sessions"),
            F.min("confirmation_time").alias("first_purchase"),
            F.max("confirmation_time").alias("last_purchase"),
        )
    )


def source_report(p: DataFrame) -> DataFrame:
    """Items, orders and buyers per source."""
    return p.groupBy("utm_source").agg(items(), orders(), buyers())


def products_bought_together(p: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the number of orders of
    both and of each, and the lift over independent buying.

    A product is its page address in lower case without the query string.
    Sessions without an id are left out, as their rows belong to many visitors.
    """
    product = F.substring_index(F.lower("page_url"), "?", 1)
    order = ["click_id", "confirmation_time"]
    bought = p.filter(F.col("click_id") != "").select(*order, product.alias("product")).distinct()
    orders = bought.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    total = bought.select(*order).distinct().agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        bought.withColumnRenamed("product", "product_a")
        .join(bought.withColumnRenamed("product", "product_b"), order)
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(orders.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .join(F.broadcast(total))
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together") * F.col("n") / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
        )
    )
