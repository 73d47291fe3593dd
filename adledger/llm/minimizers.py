"""Minimizers: the substring with the smallest hash in each sliding window of a text.

Identical windows have the same minimizer and adjacent windows usually share one, so a few rows can represent
all windows of a text. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from adledger.llm import arrays

# Windows per batch, sized to keep the working arrays in the CPU cache.
WINDOW_BATCH_SIZE = 1 << 15

_BYTE_HASHES = arrays.mix64(np.arange(1, 257, dtype=np.uint64))
_MULTIPLIERS = arrays.mix64(np.arange(257, 321, dtype=np.uint64)) | np.uint64(1)


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows sharing a minimizer: text index, start offset, window count and minimizer hash."""

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def minimizer_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    kgram_size: int | None = None,
) -> MinimizerRuns:
    """Group all `window_size`-byte windows into minimizer runs. `offsets` gives the text boundaries in `data`.

    The hashed substrings (k-grams) are `kgram_size` bytes, by default the largest power of two up to half a window.
    Longer k-grams produce more runs but fewer chance matches. Ties go to the leftmost k-gram, so two identical
    windows are never in the same run, and their runs have the same hash.
    """
    kgram_size = kgram_size or 1 << max(window_size.bit_length() - 2, 0)
    n_windows = len(data) - window_size + 1
    if n_windows <= 0:
        return MinimizerRuns(*[np.zeros(0, np.int64)] * 4)
    batch_starts = range(0, n_windows, WINDOW_BATCH_SIZE)
    batches = [
        _find_minimizer_changes(
            data[i : i + WINDOW_BATCH_SIZE + window_size - 1], window_size, kgram_size
        )
        for i in batch_starts
    ]
    change_points = np.concatenate(
        [start + positions for start, (positions, _) in zip(batch_starts, batches)]
    )
    hashes = np.concatenate([batch_hashes for _, batch_hashes in batches])

    # Split runs at text boundaries and drop windows that extend past the end of their text.
    starts = np.sort(
        np.concatenate([change_points, offsets[offsets < n_windows]]), kind="stable"
    )
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    counts = (
        np.minimum(
            np.append(starts[1:], n_windows),
            offsets[text_indices + 1] - window_size + 1,
        )
        - starts
    )
    starts, text_indices, counts = (
        column[counts > 0] for column in (starts, text_indices, counts)
    )
    run_hashes = hashes[np.searchsorted(change_points, starts, "right") - 1]
    return MinimizerRuns(
        text_indices,
        starts - offsets[text_indices],
        counts,
        arrays.mix64(run_hashes).view(np.int64),
    )


def _find_minimizer_changes(
    data: np.ndarray, window_size: int, kgram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the minimizer position changes, and those minimizers' hashes."""
    hashes, length = _BYTE_HASHES.take(data), 1
    while (step := min(length, kgram_size - length)) > 0:
        hashes = hashes[:-step] * _MULTIPLIERS[length.bit_length()] + hashes[step:]
        length += step
    # Pack the position into the low bits of each hash so the minimum also gives its position.
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while (step := min(span, window_size - length + 1 - span)) > 0:
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    change_points = arrays.run_starts(minima)
    return change_points, hashes[minima[change_points] & position_mask]
