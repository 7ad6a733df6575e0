"""Users across their sessions: credit for orders, and coming back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = "_order"


def non_empty(column: str) -> Column:
    """The text, or NULL when it is empty."""
    return F.when(F.col(column) != "", F.col(column))


def session_touches(browser: DataFrame, location: DataFrame) -> DataFrame:
    """Source and time of each session's earliest view with a source."""
    first = F.min(F.struct("event_timestamp", "event_id", "utm_source"))
    return (
        browser.filter(F.col("click_id") != "")
        .select("click_id", "event_id", "event_timestamp")
        .join(location.filter(F.col("utm_source") != "").select("event_id", "utm_source"), "event_id")
        .groupBy("click_id")
        .agg(first.alias("_first"))
        .select("click_id", F.col("_first.event_timestamp").alias("at"), F.col("_first.utm_source").alias("utm_source"))
    )


def order_attribution(
    purchases: DataFrame, browser: DataFrame, location: DataFrame, device: DataFrame
) -> DataFrame:
    """Orders credited to sources by the first touch, the last touch and equal
    shares of all touches that the order's user had until then.

    Touches and orders are never paired.  An order after ``n`` touches gives
    each of them ``1 / n``, so a touch earns the sum of that over the orders
    after it.  These running totals are taken within each day of a user and
    then carried from day to day, so a user with very many sessions is spread
    over many tasks.  Orders without a touch go to the source ''.
    """
    orders = (
        purchases.filter(F.col("click_id") != "")
        .select("click_id", F.col("confirmation_time").alias("at"))
        .distinct()
        .withColumn("utm_source", F.lit(None).cast("string"))
    )
    users = device.groupBy("click_id").agg(F.min(non_empty("user_domain_id")).alias("_user"))
    rows = (
        session_touches(browser, location)
        .withColumn(ORDER, F.lit(0))
        .unionByName(orders.withColumn(ORDER, F.lit(1)))
        .join(users, "click_id", "left")
        # A session without a user is a user of its own, whatever its id.
        .withColumn("_known", F.col("_user").isNotNull())
        .withColumn("_user", F.coalesce("_user", "click_id"))
        .withColumn("_day", F.to_date("at"))
    )
    user, day = ["_known", "_user"], ["_known", "_user", "_day"]
    is_order = F.col(ORDER) == 1
    in_day = Window.partitionBy(*day).orderBy("at", ORDER, "click_id")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    touch = F.when(~is_order, F.struct("at", "click_id", "utm_source"))
    earlier_days = Window.partitionBy(*user).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        rows.groupBy(*day)
        .agg(F.count(touch).alias("_n"), F.min(touch).alias("_first"), F.max(touch).alias("_last"))
        .select(
            *day,
            F.coalesce(F.sum("_n").over(earlier_days), F.lit(0)).alias("_n_before"),
            F.max("_last").over(earlier_days).alias("_last_before"),
            F.min("_first").over(Window.partitionBy(*user)).alias("_first"),
        )
    )
    rows = (
        rows.withColumn("_n", F.count(touch).over(so_far))
        .withColumn("_last", F.max(touch).over(so_far))
        .join(days, day)
        .withColumn("_n", F.col("_n") + F.col("_n_before"))
        .withColumn("_last", F.coalesce("_last", "_last_before"))
        .withColumn("_share", F.when(is_order & (F.col("_n") > 0), 1 / F.col("_n")).otherwise(F.lit(0.0)))
    )
    later_days = Window.partitionBy(*user).orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    shares = rows.groupBy(*day).agg(F.sum("_share").alias("_day_share")).select(
        *day, F.coalesce(F.sum("_day_share").over(later_days), F.lit(0.0)).alias("_share_after")
    )
    rest_of_day = (
        Window.partitionBy(*day)
        .orderBy(F.desc("at"), F.desc(ORDER), F.desc("click_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    touched = F.col("_n") > 0
    one, none = F.lit(1), F.lit(0)
    credit = lambda source, first, last, linear: F.struct(
        source.alias("utm_source"), first.alias("first"), last.alias("last"), linear.cast("double").alias("linear")
    )
    credits = F.when(
        is_order & touched,
        F.array(
            credit(F.col("_first.utm_source"), one, none, none), credit(F.col("_last.utm_source"), none, one, none)
        ),
    ).when(is_order, F.array(credit(F.lit(""), one, one, one))).otherwise(
        F.array(credit(F.col("utm_source"), none, none, F.col("_earned")))
    )
    return (
        rows.withColumn("_earned", F.sum("_share").over(rest_of_day))
        .join(shares, day)
        .withColumn("_earned", F.col("_earned") + F.col("_share_after"))
        .select(F.inline(credits))
        .groupBy("utm_source")
        .agg(
            F.sum("first").alias("first_touch_orders"),
            F.sum("last").alias("last_touch_orders"),
            F.sum("linear").alias("linear_orders"),
        )
        .filter(F.col("linear_orders") > 0)
    )


def weekly_retention(browser: DataFrame, device: DataFrame) -> DataFrame:
    """Per week of first visit, how many of its users came back in each week
    until the last one with views (0 where nobody did)."""
    week = F.trunc(F.to_date("event_timestamp"), "week")
    sessions = browser.filter(F.col("click_id") != "").select("click_id", week.alias("week")).distinct()
    owners = device.filter(F.col("user_domain_id") != "").select("click_id", "user_domain_id").distinct()
    first = F.min("week").over(Window.partitionBy("user_domain_id"))
    active = (
        sessions.join(owners, "click_id")
        .select("user_domain_id", "week")
        .distinct()
        .withColumn("cohort_week", first)
        .groupBy("cohort_week", F.datediff("week", "cohort_week").alias("_days"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select("cohort_week", (F.col("_days") / 7).cast("int").alias("week_no"), "active_users")
    )
    last = browser.agg(F.max(week)).first()[0]
    weeks = (F.datediff(F.lit(last).cast("date"), "cohort_week") / 7).cast("int")
    grid = active.filter(F.col("week_no") == 0).select(
        "cohort_week",
        F.col("active_users").alias("cohort_users"),
        F.explode(F.sequence(F.lit(0), weeks)).alias("week_no"),
    )
    users = F.coalesce("active_users", F.lit(0))
    return grid.join(active, ["cohort_week", "week_no"], "left").select(
        "cohort_week",
        "week_no",
        "cohort_users",
        users.alias("active_users"),
        (users / F.col("cohort_users")).alias("retention"),
    )
