from __future__ import annotations

import hashlib
import os
import random
import struct
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from adledger.llm import bpe, queries, vocabulary
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    collect_row_counts,
    read_sample_rows,
)

# Digits are grouped in threes, so a split starting inside a long number never realigns with the full-text split.
GROUPED_DIGITS = r"\p{N}{1,3}| ?\p{L}+|\s+|[^\s\p{L}\p{N}]+"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return vocabulary.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / queries.RANKS_FILE)


def create_tiktoken_encoder(ranks, pattern=vocabulary.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def tokenizer_edge_case_rows() -> list:
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "'",
        "'s",
        "'ll",
        "l",
        "re",
        "the",
        "É",
        "😀",
        "12",
        "!",
        "\u00a0",
        "\u088f",
        "中",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    texts += [
        "a" * 500,
        " " * 300 + "x",
        "x " + "1234567" * 60 + " and so on" * 20,
        "'s" * 90,
        "<|endoftext|>",
        "\u088f's",
    ]
    texts += [
        "ab " * 100 + "z" * 100 + " cd" * 100,
        "x" * 16,
        "x y " * 8,
        "a😀" * 20_000,
    ]
    return [
        *enumerate(texts),
        *edge_case_rows(
            "It's a text that is long enough for several chunks, isn't it?"
        ),
    ]


@pytest.mark.parametrize(
    ("pattern", "chunk", "overlap"),
    [
        (vocabulary.SPLIT_PATTERN, bpe.CHUNK_CHARS, bpe.OVERLAP_CHARS),
        (vocabulary.SPLIT_PATTERN, 40, 30),
        (vocabulary.SPLIT_PATTERN, 16, 8),
        (GROUPED_DIGITS, 32, 32),
    ],
)
def test_encode_matches_tiktoken_and_round_trips_for_any_chunking(
    spark, ranks, pattern, chunk, overlap
):
    rows = tokenizer_edge_case_rows()
    tokenizer = bpe.Tokenizer(spark, ranks, pattern)
    reference_encode = create_tiktoken_encoder(ranks, pattern)
    docs_df = create_corpus_df(spark, rows)
    encoded_df = tokenizer.encode(
        docs_df.withColumn("ids", lit("mine")), chunk, overlap
    )
    assert encoded_df.dtypes == [*docs_df.dtypes, ("ids", "array<int>")]
    actual = collect_row_counts(
        encoded_df.withColumn("decoded", tokenizer.decode(col("ids"))),
        "doc_id",
        "ids",
        "decoded",
    )
    assert actual == Counter(
        (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_typical_chunks_are_stitched_without_reassembly(spark, ranks):
    docs_df = create_corpus_df(spark, [(1, "some plain words " * 100)]).select(
        lit(1).alias("doc_key"), "text"
    )
    stitched_df = bpe.Tokenizer(spark, ranks)._stitched(
        bpe._split_into_chunks(docs_df, 100, 30), 100, 30
    )
    assert stitched_df.count() == 17


def test_decode_concatenates_raw_bytes(spark, ranks):
    partial_char_id = ranks["é".encode()[:1]]
    token_ids_df = spark.sql(
        f"SELECT explode(array(array({partial_char_id}), array(), NULL)) AS ids"
    )
    decoded_df = token_ids_df.select(
        bpe.Tokenizer(spark, ranks).decode(col("ids")).alias("raw")
    )
    assert decoded_df.toArrow()["raw"].to_pylist() == [b"\xc3", b"", None]


def test_handles_empty_input(spark, ranks):
    assert (
        bpe.Tokenizer(spark, ranks).encode(create_corpus_df(spark, [])).collect() == []
    )


def test_token_checksums_match_tiktoken_on_samples(spark, ranks, samples):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = reference_encode(text)
        checksums = (
            hashlib.sha256(raw).hexdigest()
            for raw in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *checksums

    reference_encode = create_tiktoken_encoder(ranks)
    actual = collect_row_counts(queries.token_checksums(spark, str(samples)), "*")
    assert actual == Counter(
        build_expected_row(*row) for row in read_sample_rows(samples)
    )
