"""Test the suffix array and line deduplication against brute-force implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl

from claimsieve.llm import suffix_array as suffix_arrays
from claimsieve.llm.line_dedup import remove_repeated_lines
from claimsieve.llm.suffix_array import find_longest_earlier_matches, build_suffix_array
from claimsieve.session import materialize
from tests.llm.corpora import (
    create_docs_df,
    generate_text,
    spans_of,
    add_edge_case_rows,
)


def split_lines(text):
    return tuple(re.findall("[^\r\n]+", text or ""))


def brute_force_line_dedup(rows, min_lines, min_bytes):
    """Flag the lines to remove from each row. ``rows`` must be distinct and in corpus order."""
    seen_suffixes, flags = [], {}
    for row in rows:
        lines = split_lines(row[1])
        flags[row] = [False] * len(lines)
        for start in range(len(lines) if row[0] is not None else 0):
            longest_match = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=(),
            )
            if (
                len(longest_match) >= min_lines
                and len("".join(longest_match).encode()) >= min_bytes
            ):
                flags[row][start : start + len(longest_match)] = [True] * len(
                    longest_match
                )
            seen_suffixes.append(lines[start:])
    return flags


def test_suffix_array_lcp_and_longest_earlier_matches(spark, monkeypatch):
    monkeypatch.setattr(suffix_arrays, "SUFFIXES_PER_BLOCK", 9)
    rng, tokens, suffixes = random.Random(3), [], {}
    for sequence_id in range(40):
        sequence, offset = (
            rng.choices([0, 0, 0, 7, 9], k=rng.randint(1, 8)),
            100 * sequence_id,
        )
        tokens += [
            (offset + index, offset + len(sequence), token)
            for index, token in enumerate(sequence)
        ]
        suffixes |= {offset + index: sequence[index:] for index in range(len(sequence))}
    order = sorted(suffixes, key=lambda pos: (suffixes[pos], pos))

    def lcp_length(left, right):
        return len(commonprefix([suffixes.get(left, []), suffixes[right]]))

    result = materialize(
        build_suffix_array(
            spark.createDataFrame(tokens, "place long, end long, token long"), 1
        )
    )
    expected = [
        (rank, b, lcp_length(a, b))
        for rank, (a, b) in enumerate(zip([None, *order], order), 1)
    ]
    assert sorted(result["rank", "place", "lcp"].collect()) == expected
    match_lengths = {
        pos: max((lcp_length(other, pos) for other in order if other < pos), default=0)
        for pos in order
    }
    assert dict(find_longest_earlier_matches(result).collect()) == {
        pos: length for pos, length in match_lengths.items() if length
    }


def test_removes_later_duplicate_spans_that_meet_thresholds(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(suffix_arrays, "SUFFIXES_PER_BLOCK", 25)
    rng = random.Random(4)
    common_lines = ["}", "ok", "end", *(generate_text(rng, 3) for _ in range(3))]
    texts = [
        rng.choice(["\n", "\r\n", "\n\n"]).join(
            rng.choice([*common_lines, generate_text(rng, 5)])
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(40)
    ]
    texts += ["\n".join(["same"] * 40), texts[0], texts[1] + "\n}"]
    docs = create_docs_df(spark, add_edge_case_rows(list(enumerate(texts)))).withColumn(
        "line", col("text")
    )
    ordered = (
        docs.select("doc_id", "text")
        .distinct()
        .orderBy("doc_id", F.hash(nvl("text", lit(""))))
        .collect()
    )
    flags = brute_force_line_dedup(list(map(tuple, ordered)), 2, 12)

    result = remove_repeated_lines(
        docs.withColumn("n_lines", lit("own")), min_lines=2, min_bytes=12
    ).collect()
    assert Counter((r.doc_id, r.line) for r in result) == Counter(
        docs["doc_id", "text"].collect()
    )
    assert any(r.n_removed for r in result)
    for r in result:
        removed_mask = flags[r.doc_id, r.line]
        assert (r.n_lines, r.n_removed, r.removed) == (
            len(removed_mask),
            sum(removed_mask),
            spans_of(removed_mask),
        )
        assert split_lines(r.text) == tuple(
            line for line, flag in zip(split_lines(r.line), removed_mask) if not flag
        )


def test_removes_short_line_only_within_longer_duplicate_span(spark):
    notice = "All rights are reserved here."
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    rows = [
        (1, f"a\n{notice}\n}}"),
        (2, f"b\n\n{notice}\n}}\nc\n"),
        (3, "d\n}"),
        (4, notice),
        (5, f"{long_text}\n{notice}"),
    ]
    result = dict(
        remove_repeated_lines(create_docs_df(spark, rows))["doc_id", "text"].collect()
    )
    assert result == {1: rows[0][1], 2: "b\n\nc\n", 3: "d\n}", 4: "", 5: long_text}


def test_empty_input(spark):
    assert remove_repeated_lines(create_docs_df(spark, [])).collect() == []
