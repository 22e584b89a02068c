"""Exact set membership tests for corpus keys using a Bloom filter cascade.

The first filter contains the member keys. The second contains the corpus keys that are false positives of the
first, the third contains the members that are false positives of the second, and so on until none remain. A key is
a member if it passes an odd number of consecutive filters (Larisch et al., "CRLite", 2017). The result is exact for
every key in the corpus or the member set. The cascade takes a few bytes per member, and lookups need no join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    concat,
    explode,
    lit,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)

from shelfrank.execution import materialize, materialize_with_count
from shelfrank.llm.arrays import to_list_array, splitmix64
from shelfrank.llm.frames import PortableBroadcast
from shelfrank.session import max_broadcast_bytes
from shelfrank.tasks import map_batches, map_column

_MIN_BITS = 512
_MIN_PART_BYTES = 1024
# False positive probability after the first level. 0.5 would save a few bits, but each extra level costs Spark jobs.
_LATER_LEVEL_FPP = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over keys given as pairs of 64-bit hashes. Each ``level`` derives different bit positions."""

    level: int
    probes: int
    words: np.ndarray

    @staticmethod
    def of(keys: DataFrame, count: int, fpp: float, level: int) -> "BloomFilter":
        """Build a filter from ``count`` hashed ``keys`` by merging per-task partial filters with a bitwise OR."""
        num_words = _optimal_num_bits(count, fpp) // 64 + 1
        probes = math.ceil(-math.log2(fpp))

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bloom = BloomFilter(level, probes, np.zeros(num_words, np.int64))
            for batch in batches:
                for probe in range(probes):
                    np.bitwise_or.at(
                        bloom.words, *bloom.bit(_pairs(batch["key"]), probe)
                    )
            yield pa.record_batch(
                {
                    "word": np.flatnonzero(bloom.words),
                    "bits": bloom.words[bloom.words != 0],
                }
            )

        partial_filters = map_batches(keys, set_bits, "word long, bits long")
        merged = (
            partial_filters.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return BloomFilter(level, probes, words)

    def bit(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for the given ``probe``."""
        position = (
            splitmix64(splitmix64(keys[0], self.level) ^ keys[1], probe)
            % (64 * len(self.words))
        ).astype(np.int64)
        return position >> 6, 1 << (position & 63)

    def passing(self, keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the subset of ``indices`` whose keys pass the filter."""
        for probe in range(self.probes):
            word, mask = self.bit(keys[:, indices], probe)
            indices = indices[self.words[word] & mask != 0]
        return indices


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> list[BloomFilter]:
    """Build the filters that separate ``members`` from the rest of ``universe``. Both need a string ``key`` column.

    The universe is scanned once, and only keys that pass the first filter are shuffled. That filter is sized to
    produce about as many false positives as there are members.
    """
    level_keys, count = materialize_with_count(
        members.select(_hash_key(col("key")).alias("key")).distinct()
    )
    if not count:
        return []
    filters = [
        BloomFilter.of(level_keys, count, _first_level_fpp(count, universe_size), 0)
    ]
    positives = _apply_bloom_filter(
        universe.select(_hash_key(col("key")).alias("key")), filters[0]
    )
    flagged = positives.withColumn("listed", lit(False)).union(
        level_keys.withColumn("listed", lit(True))
    )
    false_positives = (
        flagged.groupBy("key")
        .agg(bool_or("listed").alias("listed"))
        .filter(~col("listed"))
        .select("key")
    )
    while True:
        false_positives, count = materialize_with_count(false_positives)
        if not count:
            return filters
        filters.append(
            BloomFilter.of(false_positives, count, _LATER_LEVEL_FPP, len(filters))
        )
        level_keys, false_positives = false_positives, _apply_bloom_filter(
            level_keys, filters[-1]
        )


def with_matched_keys(df: DataFrame, members: DataFrame) -> DataFrame:
    """Replace each row's ``keys`` (an array of non-null strings) with ``found``, those present in ``members.key``.

    The cascade size is estimated up front from the member and universe counts. If it would exceed the broadcast
    limit, the members are hash-partitioned and each partition's cascade is applied in turn.
    """
    spark = df.sparkSession
    members, count = materialize_with_count(members.select("key").dropna().distinct())
    universe_size = df.agg(F.sum(size("keys"))).first()[0] or 0
    size_bytes = (
        _optimal_num_bits(count, _first_level_fpp(count, universe_size))
        + 2 * _optimal_num_bits(count, _LATER_LEVEL_FPP)
    ) // 8
    num_parts = size_bytes // max(max_broadcast_bytes(spark), _MIN_PART_BYTES) + 1
    result = df.withColumn("found", array().cast("array<string>"))
    for part in range(num_parts):
        if part:
            result = materialize(result)
        part_members = members.filter(pmod(F.hash("key"), lit(num_parts)) == part)
        filters = build_cascade(
            part_members,
            result.select(explode("keys").alias("key")),
            universe_size // num_parts,
        )
        flagged = result.withColumn(
            "flags", _probe_cascade(PortableBroadcast(spark, filters), col("keys"))
        )
        matched_keys = F.filter("keys", lambda _, index: col("flags")[index])
        result = flagged.withColumn("found", concat("found", matched_keys)).drop(
            "flags"
        )
    return result.drop("keys")


def _probe_cascade(cascade: PortableBroadcast, keys: Column) -> Column:
    def check_membership(batches: Iterator[pa.ListArray]) -> Iterator[pa.Array]:
        for key_lists in batches:
            hash_pairs = _pairs(key_lists.flatten())
            is_member = np.zeros(hash_pairs.shape[1], bool)
            indices = np.arange(hash_pairs.shape[1])
            for bloom in cascade.value:
                indices = bloom.passing(hash_pairs, indices)
                is_member[indices] ^= True
            yield to_list_array(is_member, key_lists.value_lengths().to_numpy())

    return map_column(transform(keys, _hash_key), check_membership, "array<boolean>")


def _apply_bloom_filter(keys: DataFrame, bloom: BloomFilter) -> DataFrame:
    broadcast = PortableBroadcast(keys.sparkSession, bloom)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(
                broadcast.value.passing(_pairs(batch["key"]), np.arange(len(batch)))
            )
            for batch in batches
        )

    return map_batches(keys, filter_batches, keys.schema)


def _hash_key(key: Column) -> Column:
    """Hash ``key`` to 128 bits, making collisions negligible even in a very large universe."""
    return struct(xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low"))


def _pairs(keys: pa.StructArray) -> np.ndarray:
    return np.stack([field.to_numpy() for field in keys.flatten()]).view(np.uint64)


def _first_level_fpp(member_count: int, universe_size: int) -> float:
    return min(0.5, max(member_count, 1) / max(universe_size, 1))


def _optimal_num_bits(count: int, fpp: float) -> int:
    return max(_MIN_BITS, math.ceil(-count * math.log(fpp) / math.log(2) ** 2))
