"""A persistent approximate index over review vectors that supports inserts and deletes without a rebuild.

The index directory contains three Parquet tables:

* ``centres``: the cell layout, fixed at build time;
* ``entries``: the packed vectors, partitioned by zone and sorted by cell;
* ``removed``: tombstones for deleted entries.

Inserts and deletes are both append-only. Each entry records its insert batch id in ``addition``, so an
old tombstone does not hide a review that is reinserted later.
"""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.defaults import DIMENSION, NEIGHBORS
from shelfrank.encoders.base import check_same_encoder
from shelfrank.execution import materialize_with_count
from shelfrank.operators.joins import join_on_id
from shelfrank.operators.packing import pack_vectors
from shelfrank.schemas import REVIEW_VECTORS
from shelfrank.search.layout import (
    Layout,
    choose_num_probes,
    layout_from_table,
    train_layout,
)
from shelfrank.search.neighbors import backfill_missing_hits, nearest_neighbors
from shelfrank.search.rules import SearchSpec
from shelfrank.session import unique_name
from shelfrank.sources import filesystem
from shelfrank.sources.parquet import PACKED_VECTOR_FORMAT, build_append_writer
from shelfrank.sources.vector_store import (
    write_encoder_fingerprint,
    read_encoder_fingerprint,
)
from shelfrank.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_ENTRIES_SCHEMA = "review_id bigint, parent_asin string, embedding binary, cell int, addition string, zone int"
_TOMBSTONE_SCHEMA = "review_id bigint, addition string"


class VectorIndex:
    """A vector index written to ``path`` by :meth:`build`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._centres = VersionedTable(spark, f"{path}/centres")

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        dimension: int = DIMENSION,
        encoder: str | None = None,
    ) -> "VectorIndex":
        """Build a new index from all valid ``vectors``, recording the ``encoder`` fingerprint if provided."""
        index = cls(vectors.sparkSession, path)
        if index.exists():
            raise FileExistsError(f"There is an index at {path} already")
        vectors, count = materialize_with_count(
            pack_vectors(vectors.select(REVIEW_VECTORS.names), dimension)
        )
        layout = train_layout(vectors, count, "review_id", dimension)
        filesystem.make_directory(index.spark, f"{path}/entries")
        if read_encoder_fingerprint(index.spark, path) is None:
            write_encoder_fingerprint(index.spark, path, encoder)
        index.check_encoder(encoder)
        index._centres.replace(layout.to_table(index.spark))
        index._append(vectors, layout)
        _log.info("Built an index of %d cells at %s", layout.cells, path)
        return index

    def exists(self) -> bool:
        """Return whether the layout has been written. :meth:`add` can finish a build interrupted after that point."""
        return self._centres.exists()

    @cached_property
    def layout(self) -> Layout:
        return layout_from_table(self._centres.read())

    def check_encoder(self, fingerprint: str | None) -> None:
        """Raise if the index has a stored encoder fingerprint that differs from ``fingerprint``."""
        check_same_encoder(
            read_encoder_fingerprint(self.spark, self.path), fingerprint, self.path
        )

    def add(self, vectors: DataFrame, encoder: str | None = None) -> None:
        """Insert the valid vectors of reviews not yet indexed. ``encoder`` is their encoder's fingerprint."""
        self.check_encoder(encoder)
        new_ids = vectors.select("review_id").join(
            self.entries(), "review_id", "left_anti"
        )
        self._append(
            join_on_id(vectors, new_ids, "review_id", "left_semi"), self.layout
        )

    def remove(self, review_ids: DataFrame) -> None:
        """Write tombstones that exclude the given reviews from subsequent searches."""
        tombstones = (
            self.entries()
            .select("review_id", "addition")
            .join(review_ids, "review_id", "left_semi")
        )
        build_append_writer(tombstones).parquet(f"{self.path}/removed")

    def entries(self) -> DataFrame:
        """Return the entries that have not been deleted."""
        entries = self.spark.read.schema(_ENTRIES_SCHEMA).parquet(
            f"{self.path}/entries"
        )
        if not filesystem.exists(self.spark, f"{self.path}/removed"):
            return entries
        tombstones = self.spark.read.schema(_TOMBSTONE_SCHEMA).parquet(
            f"{self.path}/removed"
        )
        return entries.join(tombstones, ["review_id", "addition"], "left_anti")

    def search(
        self, queries: DataFrame, k: int = NEIGHBORS, probes: int | None = None
    ) -> DataFrame:
        """Return each query's ``k`` nearest reviews within its ``probes`` nearest cells, with exact distances.

        Only zones probed by at least one query are read. A query whose cells hold fewer than ``k`` entries
        falls back to a full index scan.
        """
        spec = SearchSpec(k=k, dimension=self.layout.dimension)
        routed, count = materialize_with_count(
            self.layout.route(
                queries, probes or choose_num_probes(self.layout.cells, k)
            )
        )
        entries = self.entries().drop("addition")
        hits = nearest_neighbors(routed, entries, spec, query_count=count)
        return backfill_missing_hits(hits, routed.drop("cells", "zones"), entries, spec)

    def _append(self, vectors: DataFrame, layout: Layout) -> None:
        entries = layout.place(vectors.select(REVIEW_VECTORS.names))
        clustered = entries.hint("rebalance", "zone").sortWithinPartitions(
            "zone", "cell"
        )
        writer = build_append_writer(
            clustered.withColumn("addition", lit(unique_name("addition")))
        )
        writer.options(**PACKED_VECTOR_FORMAT).partitionBy("zone").parquet(
            f"{self.path}/entries"
        )
