"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate edges.

Documents with identical shingle sets are deduplicated first. Each bucket then yields a candidate edge from each member
to its centre, and edges are verified on the full sets. Star edges alone would miss two members that are similar to each
other but not to the centre. Members of buckets that still span several components therefore go through an exact prefix
filter, and further rounds of star edges resolve the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from claimsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    compute_rolling_hashes,
)
from claimsieve.llm.frames import (
    DOCUMENT_KEY,
    select_corpus,
    join_skewed_aggregate,
    select_keyed_texts,
    map_batches,
    store,
    store_with_total,
    join_findings,
)
from claimsieve.llm.texts import Texts
from claimsieve.operators.graphs import connected_components
from claimsieve.operators.joins import filter_by_keys

# The number of centres per bucket grows by this factor each pass, so components merge before many pairs are compared.
CENTRE_GROWTH = 32


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 64,
    rows_per_band: int = 8,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` (the row has that id).

    Two documents are linked if their sets of 64-bit shingle hashes have a Jaccard similarity of at least
    ``min_percent``. With the default bands, about one in 100,000 pairs at exactly 80% shares no bucket. Words are split
    on ASCII whitespace and ASCII-lowercased. A text with too few words is a single shingle, and a null or blank text
    links to nothing. Rows that share an id form one node with the edges of all its texts. Rows with a null id are kept
    and belong to no component.
    """
    if not 0 < min_percent <= 100 or min(shingle_words, bands, rows_per_band) < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and the other parameters positive"
        )
    hasher = MinHasher(shingle_words, bands, rows_per_band)
    schema = "doc_id long, variant int, size long, digest binary, buckets array<long>"
    sketches = store(
        map_batches(select_keyed_texts(docs), hasher.sketch_batches, schema)
    )
    eligible = sketches.filter("size > 0 and doc_id is not null")
    sketch_aggs = (first(name).alias(name) for name in ("size", "buckets"))
    deduped = store(
        eligible.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *sketch_aggs)
    )
    duplicates = (
        eligible.selectExpr("digest", "doc_id as source")
        .join(deduped, "digest")
        .filter("source != doc_id")
    )

    members = _get_bucket_members(deduped)
    edges, num_edges = store_with_total(
        members.selectExpr("doc_id source", "centre target").distinct(), count("*")
    )
    candidates = filter_by_keys(
        select_corpus(docs),
        edges.selectExpr("explode(array(source, target)) as doc_id"),
        ["doc_id"],
    )
    schema = "doc_id long, variant int, shingles array<long>"
    shingle_sets = store(
        map_batches(
            candidates.dropDuplicates(DOCUMENT_KEY), hasher.shingle_batches, schema
        )
    )
    labels = _label(
        duplicates.selectExpr("source", "doc_id as target").union(
            _verify_candidate_pairs(edges, shingle_sets, min_percent)
        )
    )

    unresolved, num_unresolved = _find_unresolved_docs(members, labels)
    if num_unresolved:
        candidate_components = connected_components(edges, num_edges).toDF(
            "doc_id", "area"
        )
        shingle_sets = store(
            shingle_sets.join(unresolved.join(candidate_components, "doc_id"), "doc_id")
        )
        labels = _resolve_components(
            _build_prefix_buckets(shingle_sets, min_percent),
            shingle_sets,
            labels,
            min_percent,
        )

    def build_result(finding: Column) -> Column:
        is_kept = col("doc_id").eqNullSafe(finding["component"])
        return struct(
            finding["size"].alias("n_shingles"),
            finding["component"].alias("component_id"),
            is_kept.alias("kept"),
        )

    return join_findings(
        docs,
        _with_component(sketches.select(*DOCUMENT_KEY, "size").distinct(), labels),
        build_result,
    )


@dataclass(frozen=True)
class MinHasher:
    """Converts texts to sets of shingle hashes and assigns each set one LSH bucket per band."""

    shingle_words: int
    bands: int
    rows_per_band: int

    @cached_property
    def _probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each bin's probe order, starting with itself, and each bin's rank in every probe order."""
        num_bins = self.bands * self.rows_per_band
        sort_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        probe_order = np.argsort(sort_keys, axis=1)
        return probe_order, np.argsort(probe_order, axis=1).T.astype(
            np.uint16, order="C"
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = Texts.of(pc.ascii_lower(texts)).words()
        word_hashes = words.hashes()
        shingles = mix64(compute_rolling_hashes(word_hashes, self.shingle_words))
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    mix64(compute_rolling_hashes(word_hashes[start:end], end - start))
                )
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(doc_shingles[flag_run_starts(doc_shingles)])
        return shingle_sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash in each bin, given hashes in ascending order.

        An empty bin copies the first non-empty bin in its own random probe order. This is optimal densification:
        unlike copying from a neighbour, it does not correlate consecutive empty bins.
        """
        probe_order, probe_ranks = self._probes
        num_bins = len(probe_order)
        bin_ids = (shingles >> 32) * num_bins >> 32
        is_bin_start = flag_run_starts(bin_ids)
        filled_bins = bin_ids[is_bin_start].astype(np.intp)
        min_hashes = np.zeros(num_bins, np.uint64)
        min_hashes[filled_bins] = shingles[is_bin_start]
        return min_hashes[
            probe_order[
                np.arange(num_bins),
                probe_ranks[filled_bins].min(axis=0, initial=num_bins - 1),
            ]
        ]

    def sketch_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each document's key, shingle count, shingle set digest and LSH buckets."""
        for batch in batches:
            shingle_sets = self.shingle_sets(batch["text"])
            buckets = np.empty((len(shingle_sets), self.bands), np.uint64)
            weights = mix64(np.arange(1, self.rows_per_band + 1, dtype=np.uint64)) | 1
            for row, shingles in enumerate(shingle_sets):
                buckets[row] = (
                    self.signature(shingles).reshape(self.bands, -1) @ weights
                )
            buckets = mix64(buckets + np.arange(self.bands, dtype=np.uint64)).view(
                np.int64
            )
            bucket_lists = to_list_array(
                self.bands * np.arange(len(shingle_sets) + 1), buckets.ravel()
            )
            yield batch["doc_id"], batch["variant"], list(map(len, shingle_sets)), list(
                map(xxh3_128_digest, shingle_sets)
            ), bucket_lists

    def shingle_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each document's key and full shingle set."""
        for batch in batches:
            shingle_sets = self.shingle_sets(batch["text"])
            shingle_lists = to_list_array(
                lengths_to_offsets(list(map(len, shingle_sets))),
                np.concatenate(shingle_sets).view(np.int64),
            )
            yield batch["doc_id"], batch["variant"], shingle_lists


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``bucket``'s members except its ``centre``: the smallest set, and closest to their intersection."""
    exploded = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    members = store(
        join_skewed_aggregate(
            exploded,
            exploded.groupBy("bucket").count().filter("count > 1").drop("count"),
            "bucket",
        )
    )
    centres = members.groupBy("bucket").agg(
        F.min(struct("size", "doc_id"))["doc_id"].alias("centre")
    )
    return store(
        join_skewed_aggregate(members, centres, "bucket")
        .filter("doc_id != centre")
        .drop("size")
    )


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, min_percent: int
) -> Column:
    return 100 * overlap.cast("long") >= min_percent * (
        left_size.cast("long") + right_size - overlap
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Keep the (``source``, ``target``) pairs whose full shingle sets meet the Jaccard threshold."""
    for side in ("source", "target"):
        pairs = pairs.join(
            shingle_sets.selectExpr(f"doc_id as {side}", f"shingles as {side}_set"),
            side,
        )
    overlap = size(array_intersect("source_set", "target_set"))
    return pairs.filter(
        _meets_jaccard_threshold(
            overlap, size("source_set"), size("target_set"), min_percent
        )
    )["source", "target"]


def _label(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in ``edges`` with the minimum id of its connected ``component``."""
    nodes = connected_components(*store_with_total(edges, count("*"))).toDF(
        "doc_id", "group"
    )
    min_ids = nodes.groupBy("group").agg(F.min("doc_id").alias("component"))
    return store(join_skewed_aggregate(nodes, min_ids, "group").drop("group"))


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )


def _find_unresolved_docs(
    members: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int]:
    """Return the documents that share a bucket with another component, ignoring bucket centres, and their count."""
    members = _with_component(members, labels)
    split_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("split"))
        .filter("split")
    )
    unresolved = (
        join_skewed_aggregate(members, split_buckets, "bucket")
        .select("doc_id", "component")
        .distinct()
    )
    return store_with_total(unresolved, count("*"))


def _build_prefix_buckets(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Bucket documents by prefix so that any similar pair from different components of one ``area`` shares a bucket.

    Such a pair can only share shingles that occur in several components. With shingles ordered rarest first, the number
    remaining from the first shared one onward (``left``, inclusive) must be enough to meet the Jaccard threshold.
    """
    shingles = shingle_sets.withColumn("size", size("shingles")).withColumn(
        "shingle", explode("shingles")
    )
    shingles = shingles.select(
        *DOCUMENT_KEY, "component", "size", xxhash64("area", "shingle").alias("bucket")
    )
    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(count("*").alias("uses"), spans_components)
        .filter("crosses")
    )
    frequency_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(desc("uses"), "bucket")
    ranked = join_skewed_aggregate(shingles, shared_shingles, "bucket").withColumn(
        "left", row_number().over(frequency_window)
    )
    can_match = _meets_jaccard_threshold(
        col("left"), col("size"), col("left"), min_percent
    )
    prefixes = store(
        ranked.filter(can_match).select("bucket", "doc_id", "size", "left")
    )
    min_sizes = prefixes.groupBy("bucket").agg(F.min("size").alias("smallest"))
    can_match = _meets_jaccard_threshold(
        col("left"), col("size"), col("smallest"), min_percent
    )
    return (
        join_skewed_aggregate(prefixes, min_sizes, "bucket")
        .filter(can_match)
        .drop("smallest")
    )


def _resolve_components(
    prefixes: DataFrame, shingle_sets: DataFrame, labels: DataFrame, min_percent: int
) -> DataFrame:
    """Merge components using star edges from a growing sample of centres.

    Stops once every member outside its bucket's largest component has served as a centre.
    """
    centres_per_bucket = 1
    while True:
        centres_per_bucket *= CENTRE_GROWTH
        members = store(_with_component(prefixes, labels))
        sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
        split_buckets = sizes.agg(
            expr("max_by(component, count) as largest"),
            expr("sum(count) - max(count) as others"),
        )
        split_buckets, max_unresolved = store_with_total(
            split_buckets.filter("others > 0"), F.max("others")
        )
        if not max_unresolved:
            return labels

        is_sampled = pmod(xxhash64("doc_id"), "others") < centres_per_bucket
        centres = members.join(split_buckets, "bucket").filter(
            is_sampled & (col("component") != col("largest"))
        )
        can_match = _meets_jaccard_threshold(
            least("left", "centre.left"), col("size"), col("centre.size"), min_percent
        )
        pairs = (
            join_skewed_aggregate(
                members, centres.select("bucket", struct("*").alias("centre")), "bucket"
            )
            .filter(can_match & (col("component") != col("centre.component")))
            .selectExpr(
                "least(doc_id, centre.doc_id) as source",
                "greatest(doc_id, centre.doc_id) as target",
            )
        )
        edges, num_edges = store_with_total(
            _verify_candidate_pairs(pairs.distinct(), shingle_sets, min_percent),
            count("*"),
        )
        if num_edges:
            labels = _label(edges.union(labels.select("doc_id", "component")))
        if max_unresolved <= centres_per_bucket:
            return labels
        pending_buckets = split_buckets.filter(col("others") > centres_per_bucket)
        prefixes = members.join(pending_buckets, "bucket", "left_semi").drop(
            "component"
        )
