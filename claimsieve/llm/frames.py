"""Spark helpers for the operators: Arrow batching, model broadcasts, materialization and result columns."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsieve.operators.ordering import with_running_totals
from claimsieve.session import (
    default_settings,
    materialize,
    materialize_with_total,
    releasing_scratch,
)
from claimsieve.sources import files

# A task's arrays use tens of times the memory of the input text, so keep batches far smaller than Spark's default.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

# ``variant`` distinguishes different texts that share the same id.
DOCUMENT_KEY = ["doc_id", "variant"]

_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def valid_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(raw_text())


def raw_text() -> Column:
    """Return the ``text`` column with nulls as empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text`` from ``docs``."""
    return docs.select(
        col("doc_id").cast("long"),
        F.hash(raw_text()).alias("variant"),
        raw_text().alias("text"),
    )


def select_corpus(docs: DataFrame) -> DataFrame:
    """Return the keyed texts eligible for comparison: those with a non-null id."""
    return select_keyed_texts(docs).where("doc_id is not null")


def join_texts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``variant`` and ``text`` onto ``requests`` (one row per ``doc_id``), deduplicating on the document key."""
    return texts.join(requests, "doc_id").dropDuplicates(DOCUMENT_KEY)


def make_arrow_udf(func: Callable[..., Sequence], schema: str) -> Callable[..., Column]:
    """Create a struct-returning UDF from ``func``, which maps Arrow arrays to one array per field of ``schema``."""
    _set_default_batch_bytes(SparkSession.active())
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return to_record_batch(func(*columns), arrow_schema).to_struct_array()

    return arrow_udf(process_batch, StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. Each item it yields holds one array per field of ``schema``."""
    _set_default_batch_bytes(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply ``func``, which returns one array per field of ``schema``, to each group. Group sizes must be bounded."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return groups.applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), arrow_schema)), schema
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _set_default_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


class _PickleByValue:
    """Wrapper that unpickles as its value. A plain broadcast would pickle the value's class only by reference."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, where it survives executor loss, and read it back."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize(df)


def store_with_total(df: DataFrame, aggregate: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute a count or sum over it in the same job."""
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_with_total(df, aggregate)


def store_once(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table committed in ``output_dir``, computing and writing it first if there is none.

    Each attempt writes to a new subdirectory, and the ``_FINISHED`` marker names the committed one. Intermediate
    results materialized by ``compute`` are deleted once its output is written.
    """
    marker_path = f"{output_dir}/_FINISHED"
    if not files.exists(spark, marker_path):
        with releasing_scratch(spark):
            df, attempt_id = compute(), uuid.uuid4().hex
            with default_settings(spark, _MATERIALIZE_CONF):
                df.write.parquet(f"{output_dir}/{attempt_id}")
            files.write_text_if_absent(spark, marker_path, attempt_id)
    return spark.read.parquet(f"{output_dir}/{files.read_text(spark, marker_path)}")


def join_skewed_aggregate(df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Join ``df`` to an aggregate on an integer ``join_key`` that may be skewed.

    Spark optimizes a skewed join only if both sides come directly from a shuffle. A bitwise OR with 0 hides from the
    optimizer that the aggregate is already partitioned by the join key.
    """
    return df.join(agg_df.withColumn(join_key, col(join_key).bitwiseOR(0)), join_key)


def split_into_blocks(
    df: DataFrame, order_by: Sequence[str], size: Column, limit: int
) -> Iterator[DataFrame]:
    """Split ``df`` into blocks, each with a total size below ``limit`` plus the size of one row.

    The ``order_by`` columns must form a unique key, and sizes must be positive. Empty input yields no blocks.
    """
    df, total_size = store_with_total(df, F.sum(size))
    if total_size > limit:
        cumulative = with_running_totals(df, [], order_by, {"_reached": size})
        blocks = store(
            cumulative.select(
                *df.columns, floor((col("_reached") - size) / limit).alias("_block")
            )
        )
        for block_id in range((total_size - 1) // limit + 1):
            yield blocks.where(col("_block") == block_id).drop("_block")
    elif total_size:
        yield df


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    tmp_col = _get_unused_column_name(docs)
    df = docs.withColumn(tmp_col, struct_col)
    return df.withColumns(
        {field: col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_findings(
    docs: DataFrame, findings: DataFrame, build_result: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of ``build_result(finding)`` as columns.

    ``findings`` must have at most one row per document key. The finding is a struct, or null for unmatched documents.
    """
    variant_col = _get_unused_column_name(docs)
    keyed = docs.withColumn(variant_col, F.hash(raw_text()))
    finding_col = _get_unused_column_name(keyed)
    finding = col(finding_col)
    join_condition = col("doc_id").eqNullSafe(finding["doc_id"]) & (
        col(variant_col) == finding["variant"]
    )
    joined = keyed.join(
        findings.select(struct(*findings.columns).alias(finding_col)),
        join_condition,
        "left",
    )
    return with_struct_fields(joined, build_result(finding)).drop(
        variant_col, finding_col
    )


def filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Run an operator as a filter: keep the rows whose result meets ``condition``, with the columns of ``docs``.

    ``text`` comes from the operator's output. Other columns keep their values, even if a result has the same name.
    """
    # Pack an empty placeholder for the text to avoid shuffling it twice.
    packed = docs.select(
        struct("*").withField("text", lit("")).alias("_row"), "doc_id", "text"
    )
    row = col("_row").withField("text", col("text"))
    keep_col = _get_unused_column_name(docs)
    flagged = (
        operator(packed)
        .select(row.alias("_row"), condition.alias(keep_col))
        .select("_row.*", keep_col)
    )
    # A `where` would duplicate the operator's Python UDF, so each task would need a second worker. Spark reuses those
    # workers in rotation, so each would eventually hold the peak memory of the largest step.
    return flagged.withColumn(
        keep_col, explode(when(col(keep_col), array(lit(True))))
    ).drop(keep_col)


def _get_unused_column_name(df: DataFrame) -> str:
    name = "_result"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
