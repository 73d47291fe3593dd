"""Byte-level BPE vocabulary: pre-tokenising text into pieces, encoding pieces to token ids, and decoding ids to bytes."""

from __future__ import annotations

import base64
import re
import sys
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from adledger.llm import arrays

# GPT-2 pre-tokeniser pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHED_PIECES = 300_000
MAX_CACHED_PIECE_CHARS = 64
TOKEN_BATCH_SIZE = 1_000_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a `.tiktoken` file, which has a base64-encoded token and its rank on each line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def unsupported_char_class() -> str:
    """Build a regex character class of the letters, marks and digits that are too new for tiktoken's Unicode tables."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    category_pattern = r"[\p{L}\p{M}\p{N}]"
    regex_chars = "".join(regex.findall(category_pattern, all_chars))
    byte_ranks = {bytes([value]): value for value in range(256)}
    tiktoken_chars = bytes(
        _build_encoding(byte_ranks, category_pattern).encode_ordinary(regex_chars)
    ).decode()
    code_points = np.array(
        sorted(map(ord, set(regex_chars) - set(tiktoken_chars))), np.int64
    )
    char_ranges = np.split(
        code_points, arrays.run_starts(code_points - np.arange(len(code_points)))[1:]
    )
    return "".join(
        f"{chr(char_range[0])}-{chr(char_range[-1])}"
        for char_range in char_ranges
        if len(char_range)
    )


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class Splitter:
    """Pre-tokenises text into pieces, treating `unsupported_chars` as unassigned so the output matches tiktoken."""

    def __init__(self, pattern: str, unsupported_chars: str):
        self._usual = self._careful = regex.compile(pattern)
        self._is_newer = re.compile("(?!)")
        if unsupported_chars:
            restricted_pattern = re.sub(
                r"\\p\{\w+\}",
                lambda match: f"[{match[0]}--[{unsupported_chars}]]",
                pattern,
            )
            self._careful = regex.compile(restricted_pattern, regex.VERSION1)
            self._is_newer = re.compile(
                f"[{unsupported_chars[0]}-{unsupported_chars[-1]}](?<=[{unsupported_chars}])"
            )

    def pieces(self, text: str, start: int = 0) -> list[str]:
        is_supported = text.isascii() or not self._is_newer.search(text)
        return (self._usual if is_supported else self._careful).findall(
            text, start, concurrent=False
        )


class PieceEncoder(dict):
    """Maps a piece to its token ids as packed 32-bit integers. Most pieces are common words, so merges are cached."""

    def __init__(self, ranks: dict[bytes, int]):
        self._merge = _build_encoding(ranks, r"(?s).+").encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merge(piece)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, pieces: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, pieces))


def build_token_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build a lookup table from token id to bytes, with nulls for gaps in the ranks."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def decode_ids(ids: pa.ListArray, token_table: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes. A null list decodes to null, and an out-of-range id raises an error."""
    decoded = [pa.array([], pa.binary())]
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    for chunk in arrays.slice_by_weight(lengths, TOKEN_BATCH_SIZE):
        offsets = arrays.lengths_to_offsets(lengths[chunk]).astype(np.int32)
        token_bytes = pa.ListArray.from_arrays(
            offsets, token_table.take(ids[chunk].flatten()), mask=ids[chunk].is_null()
        )
        decoded.append(pc.binary_join(token_bytes, b""))
    return pa.concat_arrays(decoded)
