"""Byte-level BPE tokenization, with long texts encoded in parallel as overlapping chunks.

Merges never cross the pieces produced by pre-tokenization, so a text can be split at any piece boundary. Exact
boundaries are only known by pre-tokenizing from the start, but a pass that starts mid-text soon synchronizes
with them and stays aligned. Each chunk is therefore pre-tokenized independently with a small overlap, and the
first boundary shared by adjacent chunks becomes their split point. Each chunk then encodes the pieces between
its two split points. A text that fits in one chunk is encoded directly, without a shuffle.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lag,
    lead,
    left,
    length,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from adledger.llm import arrays, vocabulary
from adledger.llm.corpus import doc_key, matches, text_or_empty

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class Tokenizer:
    """BPE tokenizer for DataFrames that uses a vocabulary's `ranks`. Matches tiktoken without special tokens.

    The pattern must match every character and contain no capturing groups or lookbehinds.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: dict[bytes, int],
        pattern: str = vocabulary.SPLIT_PATTERN,
    ):
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._split = (pattern, vocabulary.unsupported_char_class())

    def encode(
        self,
        docs_df: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        overlap: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Add an `ids` column of token IDs, empty for null or empty text. Chunk size does not affect the result."""
        if not 0 < overlap <= chunk_chars:
            raise ValueError("overlap must be positive and no longer than a chunk")
        docs_df = docs_df.drop("ids")
        keyed_df = docs_df.select(
            doc_key(docs_df).alias("doc_key"),
            text_or_empty(docs_df).alias("text"),
            struct("*").alias("row"),
        )
        is_long = length("text") > chunk_chars
        short_df = keyed_df.filter(~is_long).select(
            "row", self._encoded(lit(0), lit(None).cast("int")).alias("ids")
        )

        chunks_df = _split_into_chunks(keyed_df.filter(is_long), chunk_chars, overlap)
        aligned_df = self._stitched(chunks_df, chunk_chars, overlap)
        encoded_df = aligned_df.select(
            "doc_key", "index", self._encoded(col("start"), col("end")).alias("ids")
        )
        ordered_ids = flatten(sort_array(collect_list(struct("index", "ids")))["ids"])
        long_df = keyed_df.filter(is_long).join(
            encoded_df.groupBy("doc_key").agg(ordered_ids.alias("ids")), "doc_key"
        )
        return short_df.union(long_df.select("row", "ids")).select("row.*", "ids")

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. The result is valid UTF-8 if the IDs encode a complete text."""
        ranks = self._ranks

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = vocabulary.build_token_table(ranks.value)
            for id_lists in batches:
                yield vocabulary.decode_ids(id_lists, tokens)

        return decode_batches(ids)

    def checksums(self, ids: Column) -> Column:
        """Return `n_tokens` and SHA-256 checksums of the IDs (as little-endian int32) and their decoded bytes.

        For a lossless encoding, the decoded checksum equals that of the original text. This verifies the round
        trip without storing both the text and its IDs.
        """
        ranks = self._ranks

        @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = vocabulary.build_token_table(ranks.value)
            for id_lists in batches:
                lengths = id_lists.value_lengths().to_numpy().astype(np.int64)
                packed = id_lists.flatten().to_numpy().astype("<i4", copy=False)
                id_hashes = [
                    hashlib.sha256(token_ids).hexdigest()
                    for token_ids in np.split(packed, lengths.cumsum())[:-1]
                ]
                decoded_hashes = [
                    hashlib.sha256(raw.as_py()).hexdigest()
                    for raw in vocabulary.decode_ids(id_lists, tokens)
                ]
                columns = [
                    lengths,
                    pa.array(id_hashes, pa.string()),
                    pa.array(decoded_hashes, pa.string()),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
                )

        return compute_checksums(ids)

    def _stitched(
        self, chunks_df: DataFrame, chunk_chars: int, overlap: int
    ) -> DataFrame:
        """Add the `start` and `end` offsets of the span each chunk encodes. A null `end` means the end of the text.

        A split point is valid only if all earlier ones are. If adjacent chunks share no boundary (for example,
        inside a piece longer than the overlap), the remaining text is reassembled and encoded as one chunk.
        """
        boundaries_df = chunks_df.select(
            "doc_key", "index", self._boundaries(chunk_chars, overlap).alias("edges")
        )
        doc_window = Window.partitionBy("doc_key")
        ordered_window = doc_window.orderBy("index")
        shared_boundaries = array_intersect(
            col("edges.tail"), lead("edges.head").over(ordered_window)
        )
        spans_df = boundaries_df.select(
            "doc_key", "index", array_min(shared_boundaries).alias("seam")
        ).select(
            "doc_key",
            "index",
            coalesce(lag("seam").over(ordered_window), lit(0)).alias("start"),
            (col("seam") + chunk_chars).alias("end"),
            F.min(when(col("seam").isNull(), col("index")))
            .over(doc_window)
            .alias("last"),
        )
        chunk_spans_df = chunks_df.join(spans_df, ["doc_key", "index"])
        bodies = sort_array(
            collect_list(struct("index", left("text", lit(chunk_chars)).alias("body")))
        )
        remainders = chunk_spans_df.filter("index >= last").groupBy("doc_key")
        remainders = remainders.agg(
            F.min("index").alias("index"),
            array_join(bodies["body"], "").alias("text"),
            min_by("start", "index").alias("start"),
        )
        return (
            chunk_spans_df.filter("index < last")
            .drop("last")
            .unionByName(remainders, allowMissingColumns=True)
        )

    def _boundaries(self, chunk_chars: int, overlap: int) -> Column:
        """Find the piece boundaries in a chunk's overlaps with the previous (`head`) and next (`tail`) chunks."""
        splitter_args = self._split

        @arrow_udf("head array<int>, tail array<int>")
        def find_boundaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            splitter = vocabulary.Splitter(*splitter_args)
            for texts in batches:
                heads, tails = [], []
                for text in texts:
                    # Skip the last two pieces, which may depend on text beyond the end of the chunk.
                    offsets = [
                        0,
                        *accumulate(map(len, splitter.pieces(text.as_py())[:-2])),
                    ]
                    heads.append(offsets[: bisect_left(offsets, overlap)])
                    tails.append(
                        [
                            offset - chunk_chars
                            for offset in offsets[bisect_left(offsets, chunk_chars) :]
                        ]
                    )
                columns = [
                    pa.array(offsets, pa.list_(pa.int32()))
                    for offsets in (heads, tails)
                ]
                yield pa.StructArray.from_arrays(columns, ["head", "tail"])

        return find_boundaries("text")

    def _encoded(self, start: Column, end: Column) -> Column:
        """Encode the span of `text` between two piece boundaries as token IDs."""
        ranks, splitter_args = self._ranks, self._split

        @arrow_udf("array<int>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            splitter = vocabulary.Splitter(*splitter_args)
            encoder = vocabulary.PieceEncoder(ranks.value)

            def encode_span(text: str, start: int, end: int | None) -> bytes:
                pieces = splitter.pieces(text, start)
                if end is not None:
                    del pieces[
                        bisect_left(
                            [*accumulate(map(len, pieces), initial=start)], end
                        ) :
                    ]
                return encoder.encode(pieces)

            for spans in batches:
                for row_slice in arrays.slice_by_weight(
                    pc.binary_length(spans.field("text")).to_numpy(), arrays.SLICE_BYTES
                ):
                    packed = [
                        encode_span(**span) for span in spans[row_slice].to_pylist()
                    ]
                    lengths = np.fromiter(map(len, packed), np.int64) // 4
                    yield arrays.to_list_array(
                        np.frombuffer(b"".join(packed), np.int32), lengths
                    )

        return encode_batches(struct("text", start.alias("start"), end.alias("end")))


def _split_into_chunks(
    keyed_df: DataFrame, chunk_chars: int, overlap: int
) -> DataFrame:
    """Split each text into indexed chunks that overlap by `overlap` characters, shuffled across the cluster."""
    # Without a possessive quantifier, Java's regex engine recurses at every emoji and overflows the stack.
    split_df = keyed_df.select(
        "doc_key", matches(col("text"), f"(?s).{{1,{chunk_chars}}}+").alias("bodies")
    )
    next_bodies = F.slice("bodies", 2, size("bodies"))
    chunks = zip_with(
        "bodies",
        next_bodies,
        lambda body, next_body: concat_ws("", body, left(next_body, lit(overlap))),
    )
    return split_df.select(
        "doc_key", posexplode(chunks).alias("index", "text")
    ).dropDuplicates(["doc_key", "index"])
