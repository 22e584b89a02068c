"""Best-fit packing of tokenized documents into training sequences.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
The pieces are hash-partitioned into shards of bounded size, so each shard follows the corpus's length distribution
and is packed independently. The overhead is less than one sequence per shard.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfrank.execution import materialize_with_count
from shelfrank.llm.arrays import to_list_array
from shelfrank.llm.bins import best_fit_decreasing, improve_by_swaps
from shelfrank.llm.frames import PortableBroadcast, map_groups, rebatch_by_bytes
from shelfrank.llm.tokenizing import BatchTokenizer, read_tokenizer
from shelfrank.tasks import map_batches, use_small_batches

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
PIECES_PER_SHARD = 16384

_PORTION_BYTES = 2**20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT_ID,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and pack its pieces into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` and ``length`` in the document's token
    ids, ``ids_crc32`` over those ids as little-endian 32-bit integers, ``sequence_id`` and ``offset``. Set
    ``with_ids`` to include ``ids`` for :func:`assemble_sequences`. Only a document's first piece can be shorter
    than ``capacity``.

    A null or empty text produces only the EOS token. Every row is packed, even with a null or duplicate id. Empty
    input produces no rows, and other columns are ignored.
    """
    texts_df = documents.select("doc_id", "text")
    return pack_pieces(
        _tokenize_and_split(
            texts_df, read_tokenizer(tokenizer_path), capacity, eos_token_id, with_ids
        ),
        capacity,
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and a gapless ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    The packing tasks receive only the piece lengths, not the full rows.
    """
    # Sharding on a materialized row id distributes even exact duplicates, and is stable across task retries.
    row_id = monotonically_increasing_id().alias("place")
    with use_small_batches(pieces_df.sparkSession):
        materialized_df, num_pieces = materialize_with_count(
            pieces_df.select(row_id, struct("*").alias("row"))
        )
    num_shards = num_pieces // per_shard + 1
    sharded_df = materialized_df.select(
        pmod(xxhash64("place"), lit(num_shards)).alias("shard"), "place", "row.length"
    )

    def pack_shard(shard: pa.Table) -> pa.RecordBatch:
        shard_ids, row_ids, lengths = (
            column.to_numpy() for column in shard.sort_by("place").columns
        )
        bin_ids, offsets = _place(lengths, capacity)
        return pa.record_batch(
            {
                "place": row_ids,
                "id": bin_ids * num_shards + shard_ids,
                "offset": offsets,
            }
        )

    packed_df = materialized_df.join(
        map_groups(
            sharded_df, "shard", pack_shard, "place long, id long, offset long"
        ).hint("merge"),
        "place",
    )
    packed_row = (
        col("row")
        .withField("sequence_id", col("id"))
        .withField("offset", col("offset"))
    )
    return packed_df.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each piece. Pieces of equal length are interchangeable."""
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"A piece must hold 1 to {capacity} tokens")
    bins = improve_by_swaps(best_fit_decreasing(lengths.tolist(), capacity), capacity)
    piece_counts = np.array([len(bin_items) for bin_items in bins])
    slot_lengths = np.concatenate(bins)
    bin_ids = np.arange(len(bins)).repeat(piece_counts)
    slot_starts = slot_lengths.cumsum() - slot_lengths
    offsets = slot_starts - slot_starts[piece_counts.cumsum() - piece_counts][bin_ids]
    piece_to_slot = np.empty(len(lengths), np.int64)
    piece_to_slot[np.argsort(lengths, kind="stable")] = np.argsort(
        slot_lengths, kind="stable"
    )
    return bin_ids[piece_to_slot], offsets[piece_to_slot]


def _tokenize_and_split(
    texts_df: DataFrame,
    tokenizer_definition: str,
    capacity: int,
    eos_token_id: int,
    with_ids: bool,
) -> DataFrame:
    broadcast_tokenizer = PortableBroadcast(
        texts_df.sparkSession, BatchTokenizer(tokenizer_definition)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and every extra tokenizer thread would keep its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in rebatch_by_bytes(batches, "text", _PORTION_BYTES):
            piece_metadata, token_arrays = [], []
            for row_index, encoded in enumerate(
                broadcast_tokenizer.value.encode(batch["text"])
            ):
                token_ids = np.append(encoded, eos_token_id).astype("<i4")
                ends = range(
                    (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
                )
                for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
                    piece_metadata.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            end - start,
                            zlib.crc32(token_ids[start:end]),
                        )
                    )
                if with_ids:
                    token_arrays.append(token_ids)
            row_indices, piece_indices, starts, lengths, checksums = np.array(
                piece_metadata, np.int64
            ).T
            columns = {
                "doc_id": batch["doc_id"].take(row_indices).combine_chunks(),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids_crc32": checksums,
            }
            yield pa.record_batch(
                columns | {"ids": to_list_array(np.hstack(token_arrays), lengths)}
                if with_ids
                else columns
            )

    schema = f"{texts_df.select('doc_id').schema.toDDL()}, piece int, start long, length long, ids_crc32 long"
    return map_batches(
        texts_df, tokenize_batches, f"{schema}, ids array<int>" if with_ids else schema
    )
