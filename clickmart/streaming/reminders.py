"""Cart reminders kept current while views, page tags and device rows stream in.

Any row may come late and change earlier reminders: a page tag that completes a
cart view, a device row that names the shopper, a confirmation in another session.
Each batch therefore works out anew the shoppers that its rows concern, over all
their sessions, and replaces only their rows.  The result does not depend on the
order of rows or on how they were split into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from clickmart.config import max_rows_per_task
from clickmart.operators.reminders import WITHIN, left_in_cart
from clickmart.operators.sessions import session_spans
from clickmart.plans.storage import VersionedTable
from clickmart.schemas import BROWSER, DEVICE, LOCATION
from clickmart.streaming.sinks import epoch_batch

SHOPPER = "user_custom_id"
# What is kept of each feed.
KEPT = {
    BROWSER: ["event_id", "event_timestamp", "click_id"],
    LOCATION: ["event_id", "page_url_path"],
    DEVICE: ["click_id", SHOPPER],
}
_TYPES = {"event_timestamp": TimestampNTZType(), "added_at": TimestampNTZType()}


def _schema(names: list[str]) -> StructType:
    return StructType([StructField(name, _TYPES.get(name, StringType())) for name in names])


def feed_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    """The three feeds as one stream, tagged by ``feed``."""
    parts = [rows.select(F.lit(table).alias("feed"), *KEPT[table]) for table, rows in feeds.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


class CartReminders:
    """Reminders under ``root`` with the rows they follow from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen = {t: VersionedTable(spark, f"{root}/seen/{t}", _schema(names)) for t, names in KEPT.items()}
        self.left = VersionedTable(
            spark, f"{root}/left_in_cart", _schema([SHOPPER, "product", "added_at"]), replace_by=(SHOPPER,)
        )

    def update(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function for :func:`feed_rows`.  A batch that is
        repeated after a failure is stored once and gives the same reminders."""

        def process(batch: DataFrame, epoch_id: int) -> None:
            new = {}
            for table, seen in self.seen.items():
                written = seen.append(batch.filter(F.col("feed") == table), batch_id=epoch_batch(epoch_id))
                new[table] = seen.read_batch(written)
            browser, location, device = (self.seen[t].read() for t in (BROWSER, LOCATION, DEVICE))
            device = device.filter((F.col(SHOPPER) != "") & (F.col("click_id") != "")).distinct()

            tagged = browser.join(new[LOCATION].select("event_id").distinct(), "event_id", "left_semi")
            sessions = reduce(DataFrame.unionByName, [t.select("click_id") for t in (new[BROWSER], tagged, new[DEVICE])])
            people = device.join(sessions.distinct(), "click_id", "left_semi").select(SHOPPER).distinct().checkpoint()
            shoppers = device.join(people, SHOPPER, "left_semi").checkpoint()

            views = browser.join(shoppers.select("click_id").distinct(), "click_id", "left_semi")
            paths = location.select("event_id", F.coalesce("page_url_path", F.lit("")).alias("page_url_path"))
            views = views.join(paths, "event_id").distinct()
            left = left_in_cart(views, shoppers, max_rows_per_task(self.spark), session_spans(browser))
            self.left.replace_hours(left, people)

        return process

    def read(self) -> DataFrame:
        """Reminders that are due: their day is over by the latest view seen."""
        latest = self.seen[BROWSER].read().agg(F.max("event_timestamp")).first()[0]
        return self.left.read().filter(F.expr(f"added_at + {WITHIN}") <= F.lit(latest).cast("timestamp_ntz"))
