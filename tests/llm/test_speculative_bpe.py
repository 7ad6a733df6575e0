"""Guessed tokens against the tokenizer library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from clickmart.llm import speculative_bpe

PIECES = ["a", "aa", "b", " ", "  ", "\n", "é", "中", "\U0001f600", "<|endoftext|>", "'s", "12", "²", "\x1c", "\x85", "　"]
PIECES += ["the", "ing", "ther", "==", "-" * 7, *"ethrsoni"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    made = ["".join(pick.choice(PIECES) for _ in range(pick.randrange(40))) for _ in range(5000)]
    return made + ["", None, "a" * 3001, "=" * 77, "ab" * 2000, "word " * 50_000, made[7], made[7]]


def test_tokens_equal_those_of_the_library(spark, path, texts):
    library = Tokenizer.from_file(path)
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_tokens STRING").repartition(3)
    tokens = {r.doc_id: r for r in speculative_bpe.encoded(docs, path).collect()}
    digests = {r.doc_id: r for r in speculative_bpe.round_trip(docs, path).collect()}
    assert len(tokens) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tokens[i].token_ids == ids and tokens[i].n_tokens == digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_most_common_words_need_no_merging(path):
    encoder = speculative_bpe.Encoder(path)
    encoder.encode(["The report of the market said that the river was in the garden, and people came to see it."])
    assert encoder.guessed > 4 * encoder.merged


def test_broken_characters_decode_like_the_library(path):
    encoder, library = speculative_bpe.Encoder(path), Tokenizer.from_file(path)
    ids = encoder.encode(["中\U0001f600é"])[0].tolist()
    for part in (ids[i:j] for i in range(len(ids)) for j in range(i, len(ids) + 1)):
        assert encoder.decode(part) == library.decode(part, skip_special_tokens=False)


def test_empty_table(spark, path):
    assert speculative_bpe.encoded(spark.createDataFrame([], "doc_id BIGINT, text STRING"), path).count() == 0
