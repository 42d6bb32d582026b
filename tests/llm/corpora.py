"""Small synthetic test corpora, including deliberately malformed and edge-case texts."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "a" * 300,
    "ab " * 120,
    "naïve ΣΊΣΥΦΟΣ İstanbul é ́, 漢字。かな 🙂🙂 it's I'LL don't 12,345.6",
    "nul\0byte no\xa0 break   wide　\nspace\x1c \x85 end\v\f",
    "before  <|endoftext|> after<|startoftext|>.<|ENDOFTEXT|>",
]

# Batches of texts with many of the characters and fragments that tokenizers split on.
_FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0   　́.,'!1aZéßΣİ×漢🙂",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
TEXT_LIST_STRATEGY = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map("".join) | st.text(),
    max_size=6,
)


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def create_docs_df(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with ``num_partitions`` partitions."""
    rows = list(rows)
    doc_ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi né ru sha te vo wü zi",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def add_edge_case_rows(rows: list[Row]) -> list[Row]:
    """Append each edge-case text twice, a duplicate row, two texts that reuse an id, null ids and a negative id."""
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS * 2, 10**12))
    (first_id, first), (second_id, second), (_, third) = sorted(
        rows, key=lambda row: -len(row[1])
    )[:3]
    reused_ids = [
        (first_id, first),
        (second_id, third),
        (second_id, second[: len(second) // 2]),
    ]
    return [
        *rows,
        *edge_case_rows,
        *reused_ids,
        (None, first),
        (None, first),
        (None, None),
        (-5, third[len(third) // 2 :]),
    ]


def generate_overlapping_texts(seed: int, count: int = 70) -> list[Row]:
    """Generate texts with exact and near duplicates, shared excerpts, and a passage common to a third of them."""
    rng = random.Random(seed)
    passages, texts = [generate_text(rng, 60) for _ in range(4)], []
    for index in range(count):
        passage = rng.choice(passages)
        parts = [
            generate_text(rng, rng.randrange(5, 40)),
            passage[rng.randrange(150) : -rng.randrange(1, 150)],
        ]
        parts += [passages[0]] * (index % 3 == 0) + [
            generate_text(rng, 50, "a b")[::2]
        ] * (index % 5 == 0)
        texts.append(
            rng.choice([" ", "\n", " \t "]).join(rng.sample(parts, len(parts)))
        )
    texts += [
        apply_random_edits(rng, rng.choice(texts), num_edits)
        for num_edits in (0, 0, 0, 1, 2, 3)
    ]
    texts.append(" ".join([generate_text(rng, 20)] * 3))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def spans_of(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` span of each maximal run of true flags."""
    boundaries = [
        index
        for index, (a, b) in enumerate(zip([False, *flags], [*flags, False]))
        if a != b
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def flag_duplicate_spans(
    rows: list[tuple[int | None, tuple | bytes]], window_size: int
) -> list[list[bool]]:
    """Use brute force to flag the items in every window that also occurs in a row with a lower id."""
    min_id_by_window: dict = {}
    for doc_id, items in sorted(row for row in rows if row[0] is not None):
        for start in range(len(items) - window_size + 1):
            min_id_by_window.setdefault(items[start : start + window_size], doc_id)
    flags_per_row = [[False] * len(items) for _, items in rows]
    for flags, (doc_id, items) in zip(flags_per_row, rows):
        for start in range(len(items) - window_size + 1):
            if (
                doc_id is not None
                and min_id_by_window[items[start : start + window_size]] < doc_id
            ):
                flags[start : start + window_size] = [True] * window_size
    return flags_per_row
