"""Hashing and ragged-array helpers for the work inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def get_doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow windows of one item to ``width``, each joining two that touch or overlap."""
    steps, covered = [], 1
    while covered < width:
        steps.append(min(covered, width - covered))
        covered += steps[-1]
    return steps


def compute_rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width`` successive unsigned integers along the last axis, in their own type."""
    steps = get_doubling_shifts(width)
    multipliers = (mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1).astype(
        values.dtype
    )
    for step, multiplier in zip(steps, multipliers):
        joined = values[..., :-step] * multiplier
        joined += values[..., step:]
        values = joined
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return 0 followed by the running sum of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row of each item, for rows of the given lengths laid end to end."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row, and each row that differs from the one before it in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs that begin at the flagged rows."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge half-open spans that touch or overlap into maximal ones, in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    begins = np.ones(len(starts), bool)
    begins[1:] = starts[1:] > reach[:-1]
    return starts[begins], reach[np.roll(begins, -1)]


def flag_uncovered_positions(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Flag the positions below ``size`` that none of the ascending, disjoint spans covers."""
    edges = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=size)
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """Return the value of each wanted key, given ascending ``keys``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    slots = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[slots] == wanted, values[slots], default)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut ``values`` into an Arrow list per pair of successive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the row of every item in ``lists``, and the items. A null list is empty."""
    return (
        lengths_to_row_indices(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Turn log odds into probabilities, without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
