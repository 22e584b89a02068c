"""Mix sources to target weights, using only Spark SQL functions.

1. Each source's documents are concatenated in a seeded order, and its words are split into fixed-length *blocks*.
2. Each output *shard* samples how many of its slots each source fills. The draws are multinomial, conditioned on
   the source totals, so shards vary while the overall mixture meets its target word counts exactly.
3. A source's slots are numbered across shards and mapped to blocks by a pseudorandom permutation, with a new one
   for each *epoch*. No block is repeated until every block has been used once.
4. Slots and blocks are joined by index.

Only sums and one count per shard are grouped by source alone, so the job scales to sources of any size and to any
number of sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nanvl,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shelfrank.execution import materialize, materialize_with_metric
from shelfrank.llm.frames import evaluate_once, integer_divide, store
from shelfrank.llm.words import SPACE, WORD, word_count
from shelfrank.operators.joins import Lookup
from shelfrank.operators.ordering import (
    number_rows,
    exclusive_running_sum,
    with_exclusive_running_sum,
)
from shelfrank.session import get_stage_parallelism

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
MAX_EPOCHS = 3

# Maps a source's name and zero-based index (sorted by code point, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

_SHUFFLE_ROUNDS = 48
_MAX_INDICES_PER_ROW = 4096


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return lambda name, index: coalesce(try_element_at(weight_map, name), lit(default))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` to the sorted sources in round-robin order."""
    return lambda name, index: get(
        lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap)


class CorpusMixture:
    """A weighted mixture of ``documents`` (doc_id, text, source) with ``scale`` times their total word count.

    Words are allocated to sources by weight. Each target is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed to the other sources by weight. A source without a positive weight is not sampled.
    The result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. A null or blank text has size 0 and is never sampled. Every row counts as
    a document, even with a null or duplicate id. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight_fn: WeightFunction,
        scale: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS,
        shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0,
    ):
        self._documents = documents
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        size = word_count(col("text")).alias("size")
        sizes_df = documents.select(
            "doc_id", _encode_source_key().alias("stream"), _row_key(), size
        )
        # The materialized row id breaks ties, so the sort can split even many identical rows across tasks.
        indexed_df = materialize(
            sizes_df.withColumn("stored_at", monotonically_increasing_id())
        )
        sort_keys = ["stream", xxhash64(lit(seed), "key"), "key", "stored_at"]
        # ``position`` is the word offset across all sources, and is unique among rows that contain words.
        self._rows = store(
            with_exclusive_running_sum(indexed_df, "size", sort_keys, "position").drop(
                "stored_at"
            ),
            "mix_rows",
        )
        sources_df = self._rows.groupBy("stream").agg(
            F.sum("size").alias("source_size"), F.min("position").alias("origin")
        )
        weighted_df = number_rows(sources_df, ["stream"], "place").withColumn(
            "weight", weight_fn(_decode_source_key(), col("place"))
        )
        self._sources = Lookup(
            self._with_draws(_with_targets(weighted_df, scale, max_epochs))
        )
        self._slots = materialize(self._fill_slots())

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        taken_df = self._runs().groupBy("position").agg(F.sum("length").alias("taken"))
        rows_df = self._sources.joined_to(self._rows, "stream")
        non_empty_df = rows_df.filter(col("size") > 0).join(
            taken_df, "position", "left"
        )
        combined_df = non_empty_df.unionByName(
            rows_df.filter(col("size") == 0), allowMissingColumns=True
        ).fillna({"taken": 0})
        return combined_df.select(
            "doc_id",
            _decode_source_key().alias("source"),
            "size",
            "source_size",
            "target",
            "taken",
        )

    def shard_counts(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self._slots.groupBy("shard", _decode_source_key().alias("source")).agg(
            F.count("*").alias("blocks")
        )

    def blocks(self) -> DataFrame:
        """Return each sampled block's ``shard``, ``slot``, ``source`` and ``parts`` (``doc_id``, ``text`` structs).

        Only a source's last block and its last draw can be shorter than a full block.
        """
        segments_df = self._with_texts(struct("shard", "slot", "start", "length"))
        part = struct("position", "row.doc_id", col("cut.text").alias("text"))
        parts = transform(
            sort_array(collect_list(part)), lambda entry: entry.dropFields("position")
        )
        exploded_df = segments_df.select(
            "position", "row", explode("cuts").alias("cut")
        )
        return exploded_df.groupBy("cut.shard", "cut.slot", "row.source").agg(
            parts.alias("parts")
        )

    def mixed_documents(self) -> DataFrame:
        """Return the sampled input rows, once per epoch, with ``text`` reduced to the words sampled in that epoch.

        A fully sampled text is unchanged. All other columns pass through.
        """

        def build_epoch_text(epoch: Column) -> Column:
            return concat_ws(
                "", F.filter("cuts", lambda segment: segment.epoch == epoch).text
            )

        segments_df = self._with_texts(struct("epoch", "start", "length"))
        texts_df = segments_df.select(
            "row",
            explode(transform(array_distinct("cuts.epoch"), build_epoch_text)).alias(
                "text"
            ),
        )
        return texts_df.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")

    def _with_draws(self, sources_df: DataFrame) -> DataFrame:
        """Add each source's word ``quota``, its ``blocks`` and ``draws`` counts, and its ``first`` draw index."""
        size = greatest("source_size", lit(1))
        quota = F.round("target").cast("long")
        draws = integer_divide(quota, size) * self._blocks_for(size) + self._blocks_for(
            quota % size
        )
        counts_df = sources_df.withColumns(
            {"quota": quota, "blocks": self._blocks_for(size), "draws": draws}
        )
        return with_exclusive_running_sum(counts_df, "draws", ["stream"], "first")

    def _blocks_for(self, num_words: Column) -> Column:
        return integer_divide(num_words + self._block_words - 1, self._block_words)

    def _draw_counts(self) -> DataFrame:
        """Return the slot ``count`` per shard and source by permuting all draws and splitting them into shards."""
        total_draws = self._sources.rows.agg(F.sum("draws")).first()[0] or 1
        draws_df = _replicate_rows(
            self._sources.rows.select("stream", "first", "draws"), col("draws"), "draw"
        )
        permuted_index = permute_index(
            col("first") + col("draw"), lit(total_draws).cast("long"), lit(self._seed)
        )
        return draws_df.groupBy(
            integer_divide(permuted_index, self._shard_blocks).alias("shard"), "stream"
        ).count()

    def _fill_slots(self) -> DataFrame:
        """Assign a ``stream``, ``epoch``, ``block`` and word ``limit`` to each ``shard`` and ``slot``."""
        counts_df = self._draw_counts().withColumn(
            "earlier", exclusive_running_sum("count", ["stream"], ["shard"])
        )
        draw = explode(sequence("earlier", col("earlier") + col("count") - 1)).alias(
            "draw"
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64(lit(self._seed), "stream", "draw")
        )
        # Repartition explicitly: AQE would coalesce the few count rows into one task, but each explodes to many slots.
        slots_df = counts_df.repartition(
            get_stage_parallelism(counts_df.sparkSession), "shard"
        ).select("shard", "stream", draw)
        slots_df = self._sources.joined_to(
            slots_df.withColumn("slot", row_number().over(shard_window) - 1), "stream"
        )
        epoch = integer_divide(col("draw"), col("blocks"))
        index_in_epoch = col("draw") % col("blocks")
        # A source's trailing partial block comes last in each epoch, so the word count before any draw is known.
        full_blocks = integer_divide(col("source_size"), self._block_words)
        permutation_key = xxhash64(lit(self._seed), "stream", epoch)
        block = when(
            index_in_epoch < full_blocks,
            permute_index(index_in_epoch, full_blocks, permutation_key),
        ).otherwise(index_in_epoch)
        remaining_words = (
            col("quota")
            - epoch * col("source_size")
            - index_in_epoch * self._block_words
        )
        limit = least(remaining_words, lit(self._block_words))
        return slots_df.select(
            "shard",
            "slot",
            "stream",
            epoch.alias("epoch"),
            block.alias("block"),
            limit.alias("limit"),
        )

    def _runs(self) -> DataFrame:
        """Return one row per document segment in a slot, with its ``start`` and ``length`` in words."""
        rows_df = self._sources.joined_to(self._rows.filter(col("size") > 0), "stream")
        source_offset = col("position") - col("origin")
        block_indices = sequence(
            integer_divide(source_offset, self._block_words),
            integer_divide(source_offset + col("size") - 1, self._block_words),
        )
        doc_blocks_df = rows_df.withColumn("begin", source_offset).withColumn(
            "block", explode(block_indices)
        )
        block_start = col("block") * self._block_words - col("begin")
        start = greatest(block_start, lit(0))
        length = least(block_start + col("limit"), "size") - start
        joined_df = doc_blocks_df.join(self._slots, ["stream", "block"])
        return joined_df.withColumns({"start": start, "length": length}).filter(
            col("length") > 0
        )

    def _with_texts(self, segment_struct: Column) -> DataFrame:
        """Return each sampled ``row`` with ``cuts``: its sorted ``segment_struct`` values, each with ``text`` added."""
        segments_df = (
            self._runs()
            .groupBy("position", "key")
            .agg(sort_array(collect_list(segment_struct)).alias("runs"))
        )
        rows_df = self._documents.select(_row_key(), struct("*").alias("row"))
        duplicate_keys = Lookup(
            self._rows.groupBy("key").count().filter(col("count") > 1)
        )
        deduplicated_df = duplicate_keys.joined_to(
            rows_df, "key", "left_semi"
        ).dropDuplicates(["key"])
        distinct_df = (
            duplicate_keys.joined_to(rows_df, "key", "left_anti").union(deduplicated_df)
            if duplicate_keys.count
            else rows_df
        )

        def add_segment_texts(spaced_words: Column) -> Column:
            def slice_text(segment: Column) -> Column:
                return concat_ws(
                    "",
                    F.slice(
                        spaced_words,
                        segment.start.cast("int") + 1,
                        segment.length.cast("int"),
                    ),
                )

            return transform(
                "runs", lambda segment: segment.withField("text", slice_text(segment))
            )

        word_matches = regexp_extract_all("row.text", lit(f"{SPACE}*{WORD}{SPACE}*"), 0)
        return distinct_df.join(
            materialize(segments_df).hint("merge"), "key"
        ).withColumn("cuts", evaluate_once(word_matches, add_segment_texts))


def _encode_source_key() -> Column:
    """Encode the source as a non-null key that sorts nulls last."""
    return coalesce(concat(lit("0"), "source"), lit("1"))


def _decode_source_key() -> Column:
    return when(col("stream") != "1", substr("stream", lit(2)))


def _row_key() -> Column:
    """Build a join key that identifies rows with the same id, source and text."""
    return concat_ws(":", "doc_id", xxhash64(_encode_source_key(), "text")).alias("key")


def _with_targets(sources_df: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    max_words = max_epochs * col("source_size")
    sources_df, total_words = materialize_with_metric(sources_df, F.sum("source_size"))
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= max_words
        stats_df = sources_df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words)),
            F.sum(when(~is_capped, weight)),
        )
        capped_count, capped_words, uncapped_weight = stats_df.first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = max(
            words_per_weight,
            (scale * total_words - (capped_words or 0)) / uncapped_weight,
        )
        prev_capped_count = capped_count


def _replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, indexed from 0. Large counts are first chunked to spread them across tasks."""
    chunk_starts = explode(sequence(lit(0), count - 1, lit(_MAX_INDICES_PER_ROW)))
    chunks_df = df.filter(count > 0).withColumn(index_col, chunk_starts)
    indices = sequence(
        index_col, least(col(index_col) + _MAX_INDICES_PER_ROW, count) - 1
    )
    return chunks_df.repartition(get_stage_parallelism(df.sparkSession)).withColumn(
        index_col, explode(indices)
    )
