"""Versioned Parquet tables with append and upsert support, for clusters without a table format."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, struct, xxhash64
from pyspark.sql.types import BooleanType, StructType

from claimsieve.operators.joins import join_lookup, filter_by_keys
from claimsieve.operators.reshape import union_all
from claimsieve.sources import files
from claimsieve.sources.inputs import create_empty_df
from claimsieve.sources.schemas import INT, build_schema

# Session config key for the number of buckets in a new table.
NUM_BUCKETS_CONF = "spark.claimsieve.table.buckets"
DEFAULT_NUM_BUCKETS = 64

# A bucket that spans this many directories is compacted before the next write.
MAX_FOLDERS_PER_BUCKET = 32

# Retries happen soon after the original write, so only the most recent labels are retained.
MAX_RETAINED_LABELS = 100

SEED_VERSION = 0


class TableSegment(NamedTuple):
    """A data directory, its live buckets, and whether it supersedes rows in earlier segments."""

    folder: str
    buckets: list[int]
    replaces: bool = False
    label: str = ""


@dataclass(frozen=True)
class TableSnapshot:
    """Metadata for one table version. ``floors`` holds the minimum live row version of each compacted bucket."""

    number: int
    definition: dict
    buckets: int
    parts: list[TableSegment] = field(default_factory=list)
    floors: dict[str, int] = field(default_factory=dict)
    labels: list[str] = field(default_factory=list)
    view: str | None = None

    def is_live(self) -> str:
        """Return a SQL predicate that matches rows at or above their bucket's minimum live version."""
        map_entries = ", ".join(
            f"{bucket}, {min_version}" for bucket, min_version in self.floors.items()
        )
        return (
            f"_version >= nvl(map({map_entries})[_bucket], 0)"
            if map_entries
            else "true"
        )


class StoredTable:
    """A merge-on-read table with atomic writes whose cost is roughly proportional to the rows written.

    Each write adds a directory under ``data/`` and then commits a snapshot under ``versions/`` that lists the live
    directories. Readers load the latest snapshot and keep the latest rows per key, so a partial write has no effect,
    and a DataFrame from :meth:`read` stays pinned to its snapshot. Files are never modified or deleted.

    ``key`` lists the columns that :meth:`replace` matches on, using null-safe equality. Rows are hash-bucketed on
    ``bucket_by``, which is the key or a subset of it, and buckets are read and compacted independently. ``private``
    lists internal columns that are hidden from readers by default. ``seed`` provides the initial rows of a new
    table and is copied on the first write. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        seed: DataFrame | None = None,
        bucket_by: Sequence[str] | None = None,
        private: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.seed = seed
        self.bucket_by = list(key if bucket_by is None else bucket_by)
        self.private = list(private)
        if key and not set(self.bucket_by) <= set(key):
            raise ValueError("all rows of a key must fall into one bucket")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open the table at ``path`` using the definition in its latest snapshot."""
        snapshot = cls(spark, path, StructType())._latest()
        if not snapshot.number:
            raise ValueError(f"there is no table at {path}")
        return cls(
            spark,
            path,
            **snapshot.definition
            | {"schema": StructType.fromJson(snapshot.definition["schema"])},
        )

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return files.exists(self.spark, self._version_file(1))

    def read(self, with_private: bool = False) -> DataFrame:
        """Return the rows in the latest snapshot."""
        df = self._current_rows(self._latest())
        return df if with_private else df.drop(*self.private)

    def read_matching(
        self, keys_df: DataFrame, with_private: bool = False
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on the ``bucket_by`` columns, pruning all other buckets."""
        snapshot, buckets = self._latest(), None
        if snapshot.parts:
            buckets = {
                row[0]
                for row in keys_df.select(self._bucket(snapshot)).distinct().collect()
            }
        df = filter_by_keys(
            self._current_rows(snapshot, buckets), keys_df, self.bucket_by
        )
        return df if with_private else df.drop(*self.private)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` and return them as stored.

        Reusing the previous append's ``label`` replaces that append, which makes retries idempotent.
        """
        return self._write(rows, label=label)

    def replace(
        self, rows: DataFrame, keys: DataFrame | None = None, label: str = ""
    ) -> DataFrame:
        """Upsert ``rows`` and return them as stored. Deletes all existing rows whose key is in ``rows`` or ``keys``."""
        if not self.key:
            raise ValueError(f"{self.path} has no key to replace by")
        return self._write(rows, True, keys, label)

    def compact(self) -> None:
        """Compact every bucket that spans multiple directories or contains superseded rows."""
        snapshot = self._latest()
        upserted_buckets = {
            bucket
            for segment in snapshot.parts
            if segment.replaces
            for bucket in segment.buckets
        }
        self._rewrite(
            snapshot, upserted_buckets | _find_fragmented_buckets(snapshot.parts, 2)
        )

    def publish(self, view: str) -> None:
        """Publish the table as the catalog view ``view`` (``database.name``), refreshed after every write."""
        if not self.exists():
            self.append(create_empty_df(self.spark, self.schema))
        self._commit(self._latest(), view=view)

    def labels(self) -> set[str]:
        """Return the labels of the most recent committed writes."""
        return set(self._latest().labels)

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest snapshot does not reference. Do not call during a write."""
        referenced_dirs = {
            segment.folder.partition("/")[0] for segment in self._latest().parts
        }
        dir_names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in dir_names
            if name not in referenced_dirs
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _latest(self) -> TableSnapshot:
        """Load the latest snapshot. Version numbers are contiguous, so a binary search avoids a directory listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if number:
            metadata = json.loads(
                files.read_text(self.spark, self._version_file(number))
            )
            return TableSnapshot(
                **metadata
                | {"parts": [TableSegment(*segment) for segment in metadata["parts"]]}
            )
        if files.exists(self.spark, f"{self.path}/commits"):
            raise ValueError(
                f"{self.path} has an older layout; export it with the release that wrote it"
            )
        return TableSnapshot(
            SEED_VERSION,
            {},
            int(self.spark.conf.get(NUM_BUCKETS_CONF, str(DEFAULT_NUM_BUCKETS))),
        )

    def _commit(self, base_snapshot: TableSnapshot, **changes: object) -> TableSnapshot:
        definition = {
            name: getattr(self, name) for name in ("key", "bucket_by", "private")
        }
        definition["schema"] = self.schema.jsonValue()
        snapshot = replace(
            base_snapshot,
            number=base_snapshot.number + 1,
            definition=definition,
            **changes,
        )
        if not files.write_text_if_absent(
            self.spark,
            self._version_file(snapshot.number),
            json.dumps(asdict(snapshot)),
        ):
            raise RuntimeError(
                f"another writer changed {self.path}; this write was left out"
            )
        if snapshot.view:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {snapshot.view.rpartition('.')[0] or 'default'}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {snapshot.view} AS {self._current_rows_sql(snapshot)}"
            )
        return snapshot

    def _bucket(self, snapshot: TableSnapshot) -> Column:
        if not self.bucket_by:
            # Consecutive appends share a bucket, so each row is compacted at most once.
            return lit(snapshot.number // (MAX_FOLDERS_PER_BUCKET + 1))
        if snapshot.definition.get("bucket_by", self.bucket_by) != self.bucket_by:
            raise ValueError(
                f"{self.path} is bucketed by {snapshot.definition['bucket_by']}"
            )
        bucket_cols = (
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        )
        return pmod(xxhash64(*bucket_cols), snapshot.buckets).cast("int")

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        storage_schema = build_schema(
            self.schema, _version=INT, _removed=BooleanType(), _bucket=INT
        )
        if not data_dirs:
            return create_empty_df(self.spark, storage_schema)
        return self.spark.read.schema(storage_schema).parquet(
            *(f"{self.path}/data/{name}" for name in data_dirs)
        )

    def _current_rows(
        self, snapshot: TableSnapshot, buckets: Collection[int] | None = None
    ) -> DataFrame:
        if not snapshot.number and self.seed is not None:
            return self._stamped(self.seed, SEED_VERSION).select(*self.schema.names)
        segments, is_live = snapshot.parts, expr(snapshot.is_live())
        if buckets is not None:
            segments = [
                segment
                for segment in segments
                if not set(segment.buckets).isdisjoint(buckets)
            ]
            is_live &= expr(f"_bucket in ({', '.join(map(str, buckets)) or 'null'})")
        df = (
            self._scan([segment.folder for segment in segments])
            .filter(is_live)
            .filter("NOT _removed")
        )
        if upsert_dirs := [segment.folder for segment in segments if segment.replaces]:
            join_key = struct(*self.key).alias("_key")
            upserts_df = (
                self._scan(upsert_dirs)
                .filter(is_live)
                .filter(f"_version > {SEED_VERSION}")
            )
            latest_versions_df = upserts_df.groupBy(join_key).agg(
                F.max("_version").alias("_replaced_in")
            )
            df = join_lookup(
                df.select("*", join_key), latest_versions_df, ["_key"]
            ).filter("_version >= nvl(_replaced_in, 0)")
        return df.select(*self.schema.names)

    def _current_rows_sql(self, snapshot: TableSnapshot) -> str:
        """Build the SQL equivalent of :meth:`read` over the data directories, for readers without this library."""
        public_fields = [
            column for column in self.schema if column.name not in self.private
        ]
        if not snapshot.parts:
            null_exprs = (
                f"cast(null as {column.dataType.simpleString()}) AS `{column.name}`"
                for column in public_fields
            )
            return f"SELECT {', '.join(null_exprs)} WHERE false"

        def build_scan_sql(parts: Sequence[TableSegment]) -> str:
            path_glob = f"{files.qualify_path(self.spark, self.path)}/data/{{{','.join(segment.folder for segment in parts)}}}"
            return f"(SELECT * FROM parquet.`{path_glob}` WHERE {snapshot.is_live()})"

        select_sql = f"SELECT {', '.join(f'`{column.name}`' for column in public_fields)} FROM {build_scan_sql(snapshot.parts)}"
        if not (
            upsert_segments := [
                segment for segment in snapshot.parts if segment.replaces
            ]
        ):
            return f"{select_sql} WHERE NOT _removed"
        join_key = f"struct({', '.join(f'`{name}`' for name in self.key)})"
        return f"""{select_sql} LEFT JOIN (
            SELECT {join_key} AS _key, max(_version) AS _replaced_in FROM {build_scan_sql(upsert_segments)}
            WHERE _version > {SEED_VERSION} GROUP BY ALL
        ) ON {join_key} = _key WHERE NOT _removed AND _version >= nvl(_replaced_in, 0)"""

    def _stamped(
        self, rows: DataFrame, version: int, removed: bool = False
    ) -> DataFrame:
        null_columns = (
            set(self.schema.names) - set(self.key)
            if removed
            else set(self.private) - set(rows.columns)
        )
        value_exprs = {
            name: "null" if name in null_columns else f"`{name}`"
            for name in self.schema.names
        }
        cast_exprs = (
            f"cast({value_exprs[column.name]} as {column.dataType.simpleString()}) as `{column.name}`"
            for column in self.schema
        )
        return rows.selectExpr(
            *cast_exprs, f"{version} as _version", f"{removed} as _removed"
        )

    def _write(
        self,
        rows: DataFrame,
        is_upsert: bool = False,
        delete_keys_df: DataFrame | None = None,
        label: str = "",
    ) -> DataFrame:
        snapshot = self._latest()
        if label not in snapshot.labels:
            snapshot = self._rewrite(
                snapshot,
                _find_fragmented_buckets(snapshot.parts, MAX_FOLDERS_PER_BUCKET),
            )
        seed_dfs = (
            [self._stamped(self.seed, SEED_VERSION)]
            if self.seed is not None and not snapshot.number
            else []
        )
        segment = TableSegment(
            uuid.uuid4().hex,
            [],
            is_upsert and bool(seed_dfs or snapshot.parts),
            "" if is_upsert else label,
        )
        versioned_dfs = [self._stamped(rows, snapshot.number + 1), *seed_dfs]
        if segment.replaces and delete_keys_df is not None:
            versioned_dfs.append(
                self._stamped(delete_keys_df, snapshot.number + 1, removed=True)
            )

        # Sort by bucket so readers can use Parquet statistics to skip the other buckets of a large write.
        sorted_df = (
            union_all(versioned_dfs)
            .withColumn("_bucket", self._bucket(snapshot))
            .sortWithinPartitions("_bucket")
        )
        observation = Observation()
        observed_df = sorted_df.observe(
            observation, collect_set("_bucket").alias("buckets")
        )
        observed_df.write.parquet(f"{self.path}/data/{segment.folder}")
        segment = segment._replace(buckets=sorted(observation.get.get("buckets") or []))
        retained_segments = [
            other
            for other in snapshot.parts
            if not segment.label or other.label != segment.label
        ]
        labels = (
            [*snapshot.labels, label][-MAX_RETAINED_LABELS:]
            if label
            else snapshot.labels
        )
        self._commit(
            snapshot,
            parts=(
                [*retained_segments, segment] if segment.buckets else retained_segments
            ),
            labels=labels,
        )
        written_df = self._scan([segment.folder]).filter(
            f"_version > {SEED_VERSION} AND NOT _removed"
        )
        return written_df.drop("_version", "_removed", "_bucket", *self.private)

    def _rewrite(self, snapshot: TableSnapshot, buckets: set[int]) -> TableSnapshot:
        """Compact the live rows of ``buckets`` into one directory per bucket."""
        if not buckets:
            return snapshot
        data_dir = uuid.uuid4().hex
        next_version = snapshot.number + 1
        bucket_col = self._bucket(snapshot) if self.bucket_by else lit(min(buckets))
        df = self._stamped(
            self._current_rows(snapshot, buckets), next_version
        ).withColumns({"_bucket": bucket_col, "of": bucket_col})
        df.hint("rebalance", "of").write.partitionBy("of").parquet(
            f"{self.path}/data/{data_dir}"
        )

        partition_dirs = [
            name
            for name in files.list_names(self.spark, f"{self.path}/data/{data_dir}")
            if name.startswith("of=")
        ]
        segments = [
            segment._replace(buckets=sorted(set(segment.buckets) - buckets))
            for segment in snapshot.parts
        ]
        segments += [
            TableSegment(f"{data_dir}/{name}", [int(name.removeprefix("of="))])
            for name in partition_dirs
        ]
        # Without hash bucketing, a directory holds one bucket and is dropped whole, so no minimum version is needed.
        min_versions = snapshot.floors | {
            str(bucket): next_version for bucket in buckets if self.bucket_by
        }
        return self._commit(
            snapshot,
            parts=[segment for segment in segments if segment.buckets],
            floors=min_versions,
        )


def _find_fragmented_buckets(
    parts: Sequence[TableSegment], min_segments: int
) -> set[int]:
    """Return the buckets that span at least ``min_segments`` segments."""
    return {
        bucket
        for bucket, count in Counter(
            b for segment in parts for b in segment.buckets
        ).items()
        if count >= min_segments
    }
