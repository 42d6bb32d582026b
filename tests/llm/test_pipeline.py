"""Test that each corpus pipeline stage removes exactly the data injected for it."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from claimsieve.llm.frames import store, store_once
from claimsieve.llm.pieces import tokenizer_path
from claimsieve.llm.queries import WORD_TOKENIZER
from claimsieve.sources import files
from tests.llm.corpora import apply_random_edits, create_docs_df, generate_text, unpack

# Input columns whose names collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = [
    "rejected",
    "score",
    "n_removed",
    "kept",
    "contaminated",
    "ids",
    "variant",
    "_row",
    "_result",
]
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int32(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on (id, text, language) rows and returns each stage's output."""
    results = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store_once",
        lambda *args: results.append(store_once(*args)) or results[-1],
    )

    def run_pipeline(rows, benchmark_item):
        docs = [
            dict(zip(SCHEMA.names, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "own")
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(docs, SCHEMA), tmp_path / "documents.parquet"
        )
        pq.write_table(
            pa.table({"item_id": [1, None], "text": [benchmark_item, None]}),
            tmp_path / "benchmark.parquet",
        )
        assert corpus_pipeline.run(spark, str(tmp_path)) is results[-1]
        assert all(result.toArrow().schema == SCHEMA for result in results[:-1])
        return [result.collect() for result in results]

    return run_pipeline


def test_each_stage_produces_expected_output(run):
    rng = random.Random(14)
    clean_texts = [generate_text(rng, 120) for _ in range(40)]
    header = generate_text(rng, 8)
    benchmark_item = generate_text(rng, 30)
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(clean_texts)]
    rows += [
        (doc_id, generate_text(rng, 90, "the ing er on st"), "bb")
        for doc_id in range(40, 70)
    ]
    injected_texts = {
        **{
            100: None,
            101: "",
            102: "12 34",
            103: generate_text(rng, 60, "да не по ст"),
        },
        **{
            110: clean_texts[0],
            111: f"{header}\n{generate_text(rng, 50)}",
            112: f"{header}\n{(body := generate_text(rng, 50))}",
        },
        **{
            120: apply_random_edits(rng, clean_texts[1], 1),
            130: f"{generate_text(rng, 80)} {benchmark_item}",
            140: generate_text(rng, 50_000),
            None: clean_texts[2],
        },
    }
    rows += [
        *((doc_id, text, None) for doc_id, text in injected_texts.items()),
        rows[3],
    ]

    results = run(rows, benchmark_item)
    ids_per_stage = [{row[0] for row in result} for result in (rows, *results)]
    dropped_ids = [
        before - after for before, after in zip(ids_per_stage, ids_per_stage[1:])
    ]
    assert dropped_ids == [{100, 101, 102, 103}, {110}, {120}, {130}, set()]
    assert [(r.text, r.n_chars) for r in results[3] if r.doc_id == 112] == [
        (body, len(body))
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    texts = {r.doc_id: r.text for r in results[3]}
    assert len(results[4]) == len(rows) - 7
    assert all(
        unpack(r.ids) == tokenizer.encode(texts[r.doc_id]).ids for r in results[4]
    )


def test_empty_input(run):
    assert run([], "one two three four five") == [[]] * 5


def test_drop_repeated_lines_uses_one_python_worker_per_task(spark, capsys):
    header = "a line that is long enough to count"
    docs = create_docs_df(
        spark, [(1, header), (2, header), (3, f"{header}\nits own"), (4, None)]
    )
    deduplicated = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    deduplicated.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(deduplicated.collect()) == [(1, header), (3, "its own"), (4, "")]


def test_resumes_from_incomplete_stage_and_deletes_intermediate_files(
    spark, tmp_path, monkeypatch, capsys
):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": ["a", "bb", "ccc"]}),
        tmp_path / "documents.parquet",
    )
    source = str(tmp_path)
    output = str(tmp_path / "output")
    intermediates = []
    count_exprs = iter(["int(raise_error('stopped on purpose'))", "length(text)"])

    def drop_first(spark, docs, sf_dir):
        intermediates.append(store(docs.filter("doc_id > 1")))
        return intermediates[-1]

    def count_tokens(spark, docs, sf_dir):
        return docs.selectExpr("doc_id", f"{next(count_exprs)} as n_tokens")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop_first", drop_first), ("count", count_tokens)]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, source, output)
    assert sorted(corpus_pipeline.run(spark, source, output).collect()) == [
        (2, 2),
        (3, 3),
    ]
    corpus_pipeline.main(["--source", source, "--output", output])
    assert capsys.readouterr().out.endswith("2 documents, 5 tokens\n")

    (intermediate,) = intermediates
    assert [files.exists(spark, path) for path in intermediate.inputFiles()] == [False]
    (other_source := tmp_path / "other").mkdir()
    pq.write_table(
        pa.table({"doc_id": [4], "text": ["d"]}), other_source / "documents.parquet"
    )
    with pytest.raises(ValueError, match="another source"):
        corpus_pipeline.run(spark, str(other_source), output)
