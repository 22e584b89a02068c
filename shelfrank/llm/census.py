"""Find the hashes that are shared between texts across a corpus.

A corpus has about one window hash per word, too many to shuffle as rows, so they are shuffled in packed blocks:

1. Each task pre-aggregates its hashes one batch of texts at a time. One entry per hash is routed to that hash's
   bucket. Entries of other owners are already known to be shared, so they are marked ``settled`` and salted by
   owner. Even a passage found in a third of all documents adds only one entry per batch to its hash's bucket.
2. Each bucket aggregates again, now across the whole corpus, and emits the shared hashes.
3. The shared hashes are grouped by owner.

The bucket count scales with the number of hashes, so per-task memory does not grow with the corpus.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.llm.arrays import (
    to_binary_array,
    to_list_array,
    find_run_starts,
    splitmix64,
)
from shelfrank.llm.frames import map_groups, rebatch_by_bytes
from shelfrank.llm.words import utf8_texts
from shelfrank.session import get_stage_parallelism
from shelfrank.tasks import map_batches

HASHES_PER_BUCKET = 1_500_000
_PORTION_BYTES = 4 * 2**20
_BLOCKS = "bucket long, hashes binary, owners binary, settled binary"


class _Entries(NamedTuple):
    hashes: np.ndarray
    owners: np.ndarray
    settled: np.ndarray

    def take(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*(column[selection] for column in self))

    def to_blocks(self, partition_keys: np.ndarray, num_buckets: int) -> pa.RecordBatch:
        """Hash-partition the entries by ``partition_keys`` and pack them into one row per bucket."""
        bucket_ids = (splitmix64(partition_keys) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts = find_run_starts(bucket_ids[order])
        packed = [
            to_binary_array(column, np.diff(starts, append=len(order)))
            for column in self.take(order)
        ]
        return pa.record_batch(
            [bucket_ids[order[starts]].astype(np.int64), *packed],
            ["bucket", *self._fields],
        )


def find_shared_hashes(
    texts: DataFrame,
    hash_fn: Callable[[bytes], np.ndarray],
    estimated_hash_count: int,
    spare_first: bool = False,
) -> DataFrame:
    """Return the distinct ``hashes`` that each ``owner`` in ``texts`` (owner, text) shares with another owner.

    ``hash_fn`` returns a two-row array for a text: its hashes, and an independent bucketing hash for each.
    Two windows collide only if both match, which keeps the probability near 1e-13 per window at any corpus size.
    ``estimated_hash_count`` is the approximate total number of hashes. With ``spare_first``, a hash is not reported
    for its smallest owner. Owners must be non-null integers; those with no shared hashes are omitted.
    """
    parallelism = get_stage_parallelism(texts.sparkSession)
    num_buckets = parallelism * (
        estimated_hash_count // (parallelism * HASHES_PER_BUCKET) + 1
    )

    def preaggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _PORTION_BYTES):
            distinct_rows = dict.fromkeys(
                zip(batch["owner"].to_pylist(), utf8_texts(batch["text"]))
            )
            text_hashes = [hash_fn(text) for _, text in distinct_rows]
            owners = np.repeat(
                [owner for owner, _ in distinct_rows],
                [hashes.shape[1] for hashes in text_hashes],
            )
            yield _combine(
                *np.concatenate(text_hashes, axis=1), owners, num_buckets, spare_first
            )

    def aggregate_bucket(blocks: pa.Table) -> pa.RecordBatch:
        entries = _from_blocks(blocks)
        is_shared, _ = _count(entries.hashes, entries.owners, spare_first)
        shared_entries = entries.take(is_shared | entries.settled)
        return shared_entries.to_blocks(shared_entries.owners, num_buckets)

    partial_blocks = map_batches(
        texts.select("owner", "text"), preaggregate_batches, _BLOCKS
    )
    shared_blocks = map_groups(partial_blocks, "bucket", aggregate_bucket, _BLOCKS)
    return map_groups(
        shared_blocks, "bucket", _group_by_owner, "owner long, hashes array<long>"
    )


def _count(
    hashes: np.ndarray, owners: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the entries to report as shared, and one entry per hash from its smallest owner."""
    order = np.argsort(hashes)
    starts = find_run_starts(hashes[order])
    owners_by_hash = owners[order]
    counts = np.diff(starts, append=len(order))
    is_duplicate = owners_by_hash > np.minimum.reduceat(owners_by_hash, starts).repeat(
        counts
    )
    is_shared, is_first = np.zeros((2, len(order)), bool)
    is_shared[order] = (
        is_duplicate
        if spare_first
        else np.logical_or.reduceat(is_duplicate, starts).repeat(counts)
    )
    is_first[np.minimum.reduceat(np.where(is_duplicate, len(order), order), starts)] = (
        True
    )
    return is_shared, is_first


def _combine(
    hashes: np.ndarray,
    bucket_hashes: np.ndarray,
    owners: np.ndarray,
    num_buckets: int,
    spare_first: bool,
) -> pa.RecordBatch:
    is_shared, is_first = _count(hashes, owners, spare_first)
    emit_mask = is_shared | is_first
    partition_keys = np.where(is_first, bucket_hashes, hashes ^ owners)
    return (
        _Entries(hashes, owners, is_shared)
        .take(emit_mask)
        .to_blocks(partition_keys[emit_mask], num_buckets)
    )


def _from_blocks(blocks: pa.Table) -> _Entries:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(blocks[name].to_pylist()), dtype)

    return _Entries(
        unpack_column("hashes", np.int64),
        unpack_column("owners", np.int64),
        unpack_column("settled", bool),
    )


def _group_by_owner(blocks: pa.Table) -> pa.RecordBatch:
    entries = _from_blocks(blocks)
    entries = entries.take(np.lexsort((entries.hashes, entries.owners)))
    hashes, owners, _ = entries.take(find_run_starts(entries.owners, entries.hashes))
    starts = find_run_starts(owners)
    return pa.record_batch(
        {
            "owner": owners[starts],
            "hashes": to_list_array(hashes, np.diff(starts, append=len(owners))),
        }
    )
