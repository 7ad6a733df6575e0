"""Purchase detection jobs: the mart and each of its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.jobs.common import purchases_from_dir, steps_from_dir
from clickmart.operators import purchases as ops
from clickmart.operators.purchases import TRANSITION_COLUMNS
from clickmart.schemas import CORE_COLUMNS

CLASSIFIED_COLUMNS = TRANSITION_COLUMNS + ["cur_type", "next_type"]


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product view bought, with the confirmation that completed it,
    upserted into a purchase mart keyed by (click_id, event_timestamp) and
    read back."""
    from clickmart.jobs.ingestion import new_warehouse
    from clickmart.operators.marts import upsert
    from clickmart.plans.maintain import publish
    from clickmart.schemas import PURCHASE_KEY

    mart = new_warehouse(spark, data_dir, "purchases").mart("purchases")
    return publish(mart, upsert(mart.read(), purchases_from_dir(spark, data_dir), PURCHASE_KEY))


def purchases_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchases_by_product(purchases_from_dir(spark, data_dir))


def converting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).converting.select(*CORE_COLUMNS)


def next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).next_page.select(*TRANSITION_COLUMNS)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).classified.select(*CLASSIFIED_COLUMNS)


def funnel_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).funnel.select(*CLASSIFIED_COLUMNS)


def next_funnel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).next_funnel.select(
        *CLASSIFIED_COLUMNS, "next_type_in_filt"
    )


def drop_abandoned_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).kept.select(*CLASSIFIED_COLUMNS, "next_type_in_filt")


def second_funnel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).second.select(
        *CLASSIFIED_COLUMNS, "next_type_in_filt", "next_type_in_filt_2"
    )


def flag_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).flagged.select(
        "event_id",
        "click_id",
        "event_timestamp",
        "page_url_path",
        "cur_type",
        "next_type",
        "next_type_in_filt",
        "next_type_in_filt_2",
        "fl_buy",
    )


def confirmation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).confirmations


def match_next_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).matched.select(
        "event_id", "click_id", "event_timestamp", "page_url_path", "fl_buy", "confirmation_time"
    )


def purchases_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases by the stricter documented rule: a complete cart, payment,
    confirmation checkout after the product was put in the cart."""
    from clickmart.config import max_rows_per_task
    from clickmart.jobs.common import converting_core, raw_feeds

    core, sizes = converting_core(spark, raw_feeds(spark, data_dir))
    return ops.purchases_strict(core, max_rows_per_task(spark), sizes)
