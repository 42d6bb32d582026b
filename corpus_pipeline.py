"""Convert raw documents to token ids after language filtering, deduplication and benchmark decontamination.

Every stage takes ``(spark, docs, sf_dir)``, and all but the last return the columns of ``docs``. Only ``text`` and
its length ``n_chars`` are modified. Rows with the same id and text are kept or dropped together, rows with a null id
are never treated as duplicates, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2

from claimsieve.llm import bpe, language
from claimsieve.llm.decontamination import find_leaks
from claimsieve.llm.frames import filter_by_operator, store_once
from claimsieve.llm.line_dedup import remove_repeated_lines
from claimsieve.llm.minhash import near_duplicates
from claimsieve.llm.pieces import tokenizer_path
from claimsieve.llm.queries import WORD_TOKENIZER, read_benchmark, read_documents
from claimsieve.session import build_session, resolve_output_dir
from claimsieve.sources import files


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID models on the ``lang`` labels, and drop texts that match no language or have no letters."""
    return filter_by_operator(
        docs, partial(language.identify, models=language.train(docs)), ~col("rejected")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later duplicates of line sequences, drop documents that lose every line, and recompute ``n_chars``."""
    all_lines_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_lines"))
    deduplicated = filter_by_operator(docs, remove_repeated_lines, ~all_lines_removed)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return filter_by_operator(docs, near_duplicates, col("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, or a long line from an item."""
    return filter_by_operator(
        docs,
        partial(find_leaks, items=read_benchmark(spark, sf_dir)),
        ~col("contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, token count, and SHA-256 digests of the ids and decoded text."""
    encoded = bpe.encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER))
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage writes Parquet under its own name in ``output_dir`` (by default a new path in the shared directory),
    and the next stage reads from there. Rerunning with the same ``output_dir`` resumes from the first incomplete
    stage. Completed stages are never recomputed, so use a new directory if the documents change.
    """
    docs = read_documents(spark, sf_dir)
    run_dir = resolve_output_dir(spark, output_dir)
    source_marker = f"{run_dir}/_SOURCE"
    if not files.exists(spark, source_marker):
        files.write_text_if_absent(spark, source_marker, sf_dir)
    if (source := files.read_text(spark, source_marker)) != sf_dir:
        raise ValueError(f"{run_dir} holds the results of another source: {source}")
    for name, stage in STAGES:
        docs = store_once(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean and deduplicate documents, and encode them as token ids."
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder of the input tables, or catalog:DATABASE",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder of the stages' results; pass it again to resume",
    )
    args = parser.parse_args(argv)
    totals = (
        run(build_session(), args.source, args.output)
        .agg(count("*"), F.sum("n_tokens"))
        .first()
    )
    print(f"{totals[0]} documents, {totals[1] or 0} tokens")


if __name__ == "__main__":
    main()
