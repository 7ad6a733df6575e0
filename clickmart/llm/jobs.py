"""The operators applied to a folder of tables, ``(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    bpe,
    language_model,
    licenses,
    mixture,
    neighbours,
    quality_model,
    repetition,
    simhash,
    speculative_bpe,
    token_counts,
    token_files,
)
from clickmart.llm.texts import documents

SOURCE_MIX = mixture.Mix(
    domains={
        "reference": ("src1", "src2", "src3", "src4"),
        "forums": ("src5", "src6", "src7", "src8", "src9", "src10"),
    },
    weights={("reference",): 3.0, ("forums",): 2.0, ("web",): 5.0, ("web", "en"): 2.0, ("forums", "en"): 2.0},
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Number of the fold a document belongs to, by its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle_words=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and a verdict."""
    return repetition.repetition_report(documents(spark, data_dir))


def quality_training(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality_model.QualityModel:
    """A classifier learned from the labelled documents outside fold 1 of 3."""
    labels = documents(spark, data_dir, "labels").select("doc_id", "quality")
    return quality_model.train(docs, labels.filter(fold(3) != 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 1 of 3 is held out of training."""
    docs = documents(spark, data_dir)
    scored = quality_model.quality_scores(docs, quality_training(spark, data_dir, docs))
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(documents(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def with_token_counts(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with token counts from text sizes, by rates per language."""
    encoding = bpe.encoding(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    rates = mixture.token_rates(docs, lambda text: len(encoding.encode_ordinary(text)))
    return docs.withColumn(column, mixture.scaled_tokens(rates))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to the target weights of ``SOURCE_MIX``, by epoch."""
    docs = with_token_counts(documents(spark, data_dir), "tokens")
    return mixture.mixed(docs, SOURCE_MIX, "tokens").select("doc_id", "lang", "source", "tokens", "epoch")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; fold 2 of 7 is held out of training."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model = language_model.learn(docs.filter(~held_out))
    return language_model.scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents and where it stands."""
    return licenses.license_notices(documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files."""
    return token_files.token_file_index(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after personal data and
    secrets are replaced."""
    return token_counts.counts_after_edits(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the decoded bytes."""
    return bpe.round_trip(documents(spark, data_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def guessed_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return speculative_bpe.round_trip(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
