"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from claimsieve.session import materialize_with_total

# Session config: the maximum broadcast size in bytes, and the target rows per join task for a single key.
BROADCAST_LIMIT_CONF_KEY = "spark.claimsieve.join.broadcastLimit"
ROWS_PER_TASK_CONF_KEY = "spark.claimsieve.join.rowsPerTask"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 1_000_000

# Inputs up to this file size are processed in a single task and recomputed instead of materialized.
TINY_FILE_BYTES = 4 * 1024 * 1024

# Join keys are pushed down as scan filters only if there are few of them and the scan is large enough to benefit.
MAX_PUSHED_KEYS = 1000
MIN_BYTES_FOR_PUSHDOWN = 128 * 1024 * 1024

# Only the most frequent keys are salted. Any other key has under 1 / MAX_HOT_KEYS of the rows and is joined unsalted.
MAX_HOT_KEYS = 100_000

# Hot keys are detected from a sample with about this many rows for each task's worth of a key's rows.
SAMPLED_ROWS_PER_TASK = 100

# Size, in 64-bit words, of the Bloom filter used when a key set is too large to broadcast.
BLOOM_FILTER_WORDS = 1 << 20

# Streams cannot be sampled in advance, so every key is salted across this many buckets.
STREAM_SALT_BUCKETS = 8

_ROW_OVERHEAD_BYTES = 32
_FIELD_WIDTH_BYTES = 8


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    stored: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` with at most one row per key. Semi and anti joins allow duplicate keys.

    Small lookups are broadcast; larger ones use a shuffle join with hot keys salted across several tasks.
    Measuring the lookup may materialize it; set ``stored`` to skip this if it is already a plain scan.
    """
    if how in ("left_semi", "left_anti"):
        lookup = deduplicate_rows(lookup.select(*on))
        stored = False
    elif how not in ("inner", "left"):
        raise ValueError(f"a lookup cannot be joined by {how!r}")
    return join_measured_lookup(facts, *measure_for_broadcast(lookup, stored), on, how)


def join_measured_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    can_broadcast: bool,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a ``lookup`` returned by :func:`measure_for_broadcast`, so several joins can reuse one measurement."""
    if can_broadcast:
        return _broadcast_join(facts, lookup, on, how)
    if facts.isStreaming:
        return _salted_stream_join(facts, lookup, on, how)
    if how in ("inner", "left_semi"):
        facts = _apply_bloom_filter(facts, lookup, on)
    return _salted_join(facts, lookup, on, how)


def filter_by_keys(facts: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``facts`` whose join key is in ``keys``, preserving column order."""
    return join_lookup(facts, keys, on, "left_semi").selectExpr(
        *(f"`{name}`" for name in facts.columns)
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows``, avoiding a shuffle for inputs up to ``TINY_FILE_BYTES``."""
    return (
        rows.coalesce(1) if _get_plan_size_bytes(rows) <= TINY_FILE_BYTES else rows
    ).distinct()


def measure_for_broadcast(
    rows: DataFrame, stored: bool = False
) -> tuple[DataFrame, bool]:
    """Return ``rows`` and whether their measured size is below the broadcast limit."""
    is_tiny = _get_plan_size_bytes(rows) <= TINY_FILE_BYTES
    if stored or is_tiny:
        size_bytes = (rows.coalesce(1) if is_tiny else rows).agg(
            _estimate_total_bytes(rows)
        ).collect()[0][0] or 0
    else:
        rows, size_bytes = materialize_with_total(rows, _estimate_total_bytes(rows))
    return rows, size_bytes < _get_broadcast_limit(rows)


def _get_broadcast_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _get_plan_size_bytes(rows: DataFrame) -> int:
    # The size estimate shown by ``explain("cost")``; PySpark has no other accessor for it.
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_total_bytes(rows: DataFrame) -> Column:
    row_size_sql = " + ".join(
        _build_value_size_sql(f"`{field.name}`", field.dataType)
        for field in rows.schema
    )
    return expr(f"sum({_ROW_OVERHEAD_BYTES}L + {row_size_sql})")


def _build_value_size_sql(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of ``value`` in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _build_value_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, (ArrayType, MapType)):
        return _build_value_size_sql(f"string({value})", StringType())
    if isinstance(kind, (StringType, BinaryType)):
        return f"{_FIELD_WIDTH_BYTES} + nvl(octet_length({value}), 0)"
    return str(_FIELD_WIDTH_BYTES)


def _broadcast_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join to a ``lookup`` that :func:`measure_for_broadcast` found small enough to broadcast."""
    if (
        how in ("inner", "left_semi")
        and not facts.isStreaming
        and _get_plan_size_bytes(facts) >= MIN_BYTES_FOR_PUSHDOWN
    ):
        facts = _push_down_key_filters(facts, lookup.select(*on))
    return facts.join(broadcast(lookup), list(on), how)


def _push_down_key_filters(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``IN`` filters for the string columns of a small key set, so the scan can skip files and row groups."""
    key_rows = keys.take(MAX_PUSHED_KEYS + 1)
    if len(key_rows) > MAX_PUSHED_KEYS:
        return facts
    for name, dtype in keys.dtypes:
        if dtype == "string":
            facts = facts.filter(
                col(name).isin(sorted({row[name] for row in key_rows} - {None}))
            )
    return facts


def _apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Use a fixed-size Bloom filter to drop most fact rows with no match in ``lookup`` before the shuffle."""
    if facts.select(*on).dtypes != lookup.select(*on).dtypes:
        # Equal values of different types hash differently.
        return facts
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = expr(f"pmod({key_hash}, {BLOOM_FILTER_WORDS})")
    bitmask = expr(
        " | ".join(
            f"(1L << int(({key_hash} >>> {shift}) & 63))" for shift in (46, 52, 58)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return facts.join(broadcast(bloom_filter), might_contain, "left_semi")


def _salted_stream_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    # Null keys never match, so they can use a separate salt for each input partition.
    has_null = " or ".join(f"`{name}` is null" for name in on)
    salt = expr(
        f"if({has_null}, -1 - spark_partition_id(), spark_partition_id() % {STREAM_SALT_BUCKETS})"
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(expr(f"sequence(0, {STREAM_SALT_BUCKETS - 1})"))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    rows_per_task = int(
        facts.sparkSession.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task)
    key_hash = xxhash64(*on).alias("_key_hash")
    # Sampling only determines the salt bucket counts; every row is still joined. Materialize the counts so both
    # sides of the join agree on them. At two integers per hot key, they take a few megabytes at most.
    hot_keys, hot_key_count = materialize_with_total(
        facts.select(key_hash)
        .sample(fraction, seed=1)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / (fraction * rows_per_task)).cast("int").alias("_pieces"))
        .filter("_pieces > 1")
        .orderBy(desc("_pieces"))
        .limit(MAX_HOT_KEYS),
        count("*"),
    )
    if not hot_key_count:
        return facts.join(lookup, list(on), how)

    def with_bucket_count(rows: DataFrame) -> DataFrame:
        return (
            rows.select("*", key_hash)
            .join(broadcast(hot_keys), "_key_hash", "left")
            .fillna(1, ["_pieces"])
        )

    # Salting by input partition distributes even identical rows and is deterministic across task retries.
    salted_facts = with_bucket_count(facts).withColumn(
        "_salt", spark_partition_id() % col("_pieces")
    )
    salted_lookup = with_bucket_count(lookup).withColumn(
        "_salt", explode(expr("sequence(0, _pieces - 1)"))
    )
    temp_cols = ("_key_hash", "_pieces")
    return (
        salted_facts.drop(*temp_cols)
        .join(salted_lookup.drop(*temp_cols), [*on, "_salt"], how)
        .drop("_salt")
    )
