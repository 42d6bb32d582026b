"""Finding the fingerprints that occur more than once, so that exact methods need to look only there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from claimsieve.llm.arrays import (
    GOLDEN_RATIO_64,
    flag_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from claimsieve.llm.frames import DOCUMENT_KEY, map_batches, map_groups, store
from claimsieve.llm.texts import Texts

# A task holds the fingerprints of this much text at a time.
TEXT_BYTES_PER_BUCKET = 4 * 1024 * 1024

# An entry is three 64-bit integers: fingerprint, document and place.
_ENTRY_BYTES = 24

Fingerprinter = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_repeated_fingerprints(
    texts: DataFrame, fingerprinter: Fingerprinter
) -> DataFrame:
    """Return ``doc_id`` and ``place`` of every occurrence of a fingerprint that occurs more than once.

    ``fingerprinter`` gives the row in the batch, an integer place and a 64-bit hash for each occurrence.
    ``owner_id`` and ``owner_place`` name an occurrence of the same fingerprint that is no later. An occurrence may be
    listed twice; one of its owners, or one of theirs, is the earliest of all.
    """
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        size // TEXT_BYTES_PER_BUCKET + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            batch = batch.filter(
                flag_run_starts(*(batch[name].to_numpy() for name in DOCUMENT_KEY))
            )
            rows, places, hashes = fingerprinter(Texts.of(batch["text"]))
            yield pack_entries(
                salt_repeated_entries(hashes, batch["doc_id"].to_numpy()[rows], places),
                buckets,
            )

    # The sort makes a task that is run again cut the same batches, and so send the same entries.
    parcels = map_batches(
        texts.sortWithinPartitions(*DOCUMENT_KEY),
        scatter,
        "bucket long, entries binary",
    )
    schema = "doc_id long, place long, owner_id long, owner_place long"
    return map_groups(parcels.groupBy("bucket"), _find_bucket_duplicates, schema)


def filter_later_duplicates(repeats: DataFrame) -> DataFrame:
    """Reduce :func:`repeated_fingerprints` to the occurrences that a smaller id has too, each with such an owner."""
    later = store(repeats.filter("doc_id > owner_id or place > owner_place"))
    copied = later.filter("doc_id > owner_id")
    echoes = later.filter("doc_id = owner_id").selectExpr(
        "doc_id", "owner_place as place", "place as echo"
    )
    # These rows compress so well that the size of their files would pass far too many for a broadcast.
    echoed = copied.join(echoes.hint("merge"), ["doc_id", "place"])
    return copied.union(echoed.select("doc_id", "echo", "owner_id", "owner_place"))


def _find_first_occurrences(
    hashes: np.ndarray, doc_ids: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entries whose hash occurs more than once, and for each the earliest entry with that hash."""
    order = np.argsort(hashes)
    begins = flag_run_starts(hashes[order])
    order = order[~(begins & np.roll(begins, -1))]
    order = order[np.lexsort((places[order], doc_ids[order], hashes[order]))]
    starts, sizes = find_runs(flag_run_starts(hashes[order]))
    return order, np.repeat(order[starts], sizes)


def salt_repeated_entries(
    hashes: np.ndarray, doc_ids: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return a batch's entries. Those that repeat within it meet under a key of their own.

    Only the earliest of them also reports under the true fingerprint. However many documents share a passage, and
    however often each repeats it, a batch thus sends its bucket one entry.
    """
    repeated, owners = _find_first_occurrences(hashes, doc_ids, places)
    reports = np.ones(len(hashes), bool)
    reports[repeated] = repeated == owners
    keys = np.concatenate(
        [
            hashes[reports],
            mix64(hashes[repeated] + doc_ids[owners].view(np.uint64) * GOLDEN_RATIO_64),
        ]
    )
    sent = np.concatenate([np.flatnonzero(reports), repeated])
    return np.column_stack([keys.view(np.int64), doc_ids[sent], places[sent]])


def pack_entries(entries: np.ndarray, buckets: int) -> tuple[np.ndarray, pa.Array]:
    """Make one parcel per bucket. Like bytes of all entries lie together, so that ids and places compress well."""
    bucket = ((entries[:, 0].view(np.uint64) >> 32) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts, sizes = find_runs(flag_run_starts(bucket[order]))
    by_size = np.argsort(sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    raw = (
        entries.take(order[concat_ranges(starts, sizes)], axis=0).ravel().view(np.uint8)
    )
    parcels = _transpose_payloads(
        Texts(raw, _ENTRY_BYTES * lengths_to_offsets(sizes)), (-1, _ENTRY_BYTES)
    )
    return bucket[order[starts]], parcels.to_arrow()


def unpack_entries(parcels: pa.Array) -> np.ndarray:
    """Return the entries of all ``parcels``."""
    by_size = Texts.of(parcels.take(pc.sort_indices(pc.binary_length(parcels))))
    return (
        _transpose_payloads(by_size, (_ENTRY_BYTES, -1))
        .data.reshape(-1, _ENTRY_BYTES)
        .view(np.int64)
    )


def _transpose_payloads(parcels: Texts, shape: tuple[int, int]) -> Texts:
    """Transpose each parcel as a byte matrix. A large corpus makes many tiny ones, so each size takes one step."""
    data = np.empty_like(parcels.data)
    for first, count in zip(*find_runs(flag_run_starts(parcels.lengths))):
        part = slice(parcels.offsets[first], parcels.offsets[first + count])
        turned = parcels.data[part].reshape(count, *shape).transpose(0, 2, 1)
        data[part].reshape(turned.shape)[:] = turned
    return Texts(data, parcels.offsets)


def _find_bucket_duplicates(parcels: pa.Table) -> tuple:
    hashes, doc_ids, places = unpack_entries(
        parcels["entries"].combine_chunks()
    ).T.copy()
    repeated, owners = _find_first_occurrences(hashes, doc_ids, places)
    as_sent = np.argsort(repeated)
    repeated = repeated[as_sent]
    owners = owners[as_sent]
    return doc_ids[repeated], places[repeated], doc_ids[owners], places[owners]
