"""Remove spans from texts. A span is a half-open, zero-based range of bytes, words or lines."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, shiftleft

from claimsieve.llm.arrays import (
    to_list_array,
    flatten,
    merge_spans,
    lengths_to_offsets,
)
from claimsieve.llm.frames import (
    DOCUMENT_KEY,
    make_arrow_udf,
    raw_text,
    store,
    join_findings,
)
from claimsieve.llm.texts import Texts, Words

_REPORT_SCHEMA = "n_removed long, removed array<struct<start: long, end: long>>"


def remove_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans, adding the ``kept`` bytes, ``n_bytes``, ``n_removed`` and the merged ``removed`` spans.

    ``spans`` has the document key, ``start`` and ``end``; its rows may overlap.
    """

    def remove_spans(text_array: pa.Array, span_lists: pa.ListArray) -> tuple:
        texts = Texts.of(text_array)
        _, starts, ends, report = _merge_batch_spans(span_lists, texts.offsets)
        return texts.without(starts, ends).to_arrow(), texts.lengths, *report

    return _apply_span_removal(
        docs, spans, remove_spans, f"kept binary, n_bytes long, {_REPORT_SCHEMA}"
    )


def remove_units(
    docs: DataFrame,
    spans: DataFrame,
    split_fn: Callable[[Texts], Words],
    count_column: str,
) -> DataFrame:
    """Remove word or line spans from ``text``; add the original unit count, ``n_removed`` and the ``removed`` spans.

    Each span is removed with its trailing separators, or with its leading separators if it ends the text.
    """

    def remove_spans(text_array: pa.Array, span_lists: pa.ListArray) -> tuple:
        texts = Texts.of(text_array)
        units = split_fn(texts)
        rows, start_unit, end_unit, report = _merge_batch_spans(
            span_lists, units.offsets
        )
        is_prefix = start_unit == units.offsets[rows]
        is_suffix = end_unit == units.offsets[rows + 1]
        starts = np.select(
            [is_prefix & is_suffix, is_suffix],
            [texts.offsets[rows], units.ends[start_unit - 1]],
            units.starts[start_unit],
        )
        next_starts = units.starts[end_unit - is_suffix]
        ends = np.select(
            [is_prefix & is_suffix, is_suffix],
            [texts.offsets[rows + 1], units.ends[end_unit - 1]],
            next_starts,
        )
        return (
            texts.without(starts, ends).to_arrow().view(pa.large_string()),
            units.counts,
            *report,
        )

    return _apply_span_removal(
        docs, spans, remove_spans, f"text string, {count_column} long, {_REPORT_SCHEMA}"
    )


def _apply_span_removal(
    docs: DataFrame, spans: DataFrame, remove_fn: Callable, schema: str
) -> DataFrame:
    # A text has fewer than 2 ** 31 bytes, so both ends of a span fit in one 64-bit integer.
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_by_doc = store(
        spans.groupBy(*DOCUMENT_KEY).agg(collect_list(packed).alias("spans"))
    )
    return join_findings(
        docs,
        spans_by_doc,
        lambda findings: make_arrow_udf(remove_fn, schema)(
            raw_text(), findings["spans"]
        ),
    )


def _merge_batch_spans(
    span_lists: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Return each merged span's row index and batch-relative start and end, along with the report columns."""
    rows, packed = flatten(span_lists)
    packed = packed.to_numpy()
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(
        padded_offsets[rows] + (packed >> 32),
        padded_offsets[rows] + (packed & 0xFFFFFFFF),
    )
    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    span_offsets = np.searchsorted(starts, padded_offsets)
    removed = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    return (
        rows,
        starts - rows,
        ends - rows,
        (
            np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            to_list_array(span_offsets, removed),
        ),
    )
