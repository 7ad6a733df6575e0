"""From raw documents to token ids, in stages.

Each stage works on the documents that the one before kept, written as Parquet
in between, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import new_work_dir, stored
from clickmart.llm import bpe, jobs, mixture, quality_model, repetition, simhash
from clickmart.llm.texts import documents


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    return repetition.without_repetitive(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels of
    ``data_dir``, predicts to be good."""
    model = jobs.quality_training(spark, data_dir, documents(spark, data_dir))
    return quality_model.good_documents(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn to the target weights; one taken in two epochs appears twice.

    Every text's own tokens count against the budgets.  The mix reads the counts
    several times, so they are stored."""
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    counted = stored(bpe.with_token_counts(docs, ranks, "_tokens_of_text"), "token-counts")
    return mixture.mixed(counted, jobs.SOURCE_MIX, "_tokens_of_text").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe.encoded(docs, ranks, keep=("doc_id", "lang", "source"))


STAGES = [
    ("repetition rules", drop_repetitive),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
