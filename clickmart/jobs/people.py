"""Jobs about the people behind the sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.config import configure, ensure_checkpoint_dir, max_rows_per_task, new_work_dir
from clickmart.functions.times import ntz
from clickmart.operators import identities, propensity
from clickmart.schemas import BROWSER, DEVICE, LOCATION
from clickmart.sources.tables import read_raw

# Propensities are learned from views before this time and given to later sessions.
LEARNED_UNTIL = "2026-03-22 00:00:00"


def user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session, user id and e-mail with the person it belongs to."""
    configure(spark)
    return identities.user_identities(read_raw(spark, data_dir, DEVICE))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each view of the latest sessions, how likely a confirmation follows.  The
    rates are stored, so that later views can be scored without the history."""
    configure(spark)
    ensure_checkpoint_dir(spark)
    views = propensity.typed_views(read_raw(spark, data_dir, BROWSER), read_raw(spark, data_dir, LOCATION)).checkpoint()
    situated = propensity.situations(views, max_rows_per_task(spark))
    model = f"{new_work_dir(spark, 'purchase_propensity')}/rates"
    before = F.col("event_timestamp") < ntz(LEARNED_UNTIL)
    propensity.rates(situated.filter(before)).write.parquet(model)
    known = views.filter(before).select("click_id").distinct()
    new = situated.filter(~before).join(known, "click_id", "left_anti")
    return propensity.scored(new, spark.read.schema(propensity.RATES_SCHEMA).parquet(model))
