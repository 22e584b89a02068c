"""An exact similarity self-join of token sets through a token-group matrix.

Similar sets are put into *groups* of bounded size, and each group is stored with the union of its tokens. A query
cannot overlap a member by more than it overlaps the union, so a group is opened only for the queries whose bound
reaches the threshold (Li, Yu and Koudas, "LES3: Learning-based exact set similarity search", 2021).

The matrix is read sparsely. With tokens ordered from rare to common, two similar sets share a token among their
first few, so bounds are computed only between groups that share such a *probe*.

Sets that belong together form a *family*, which takes as many groups as it needs. The grouping decides only how
much work is done, never which links are found.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfrank.execution import materialize
from shelfrank.llm.arrays import sorted_distinct
from shelfrank.llm.components import connected_components
from shelfrank.llm.frames import evaluate_once, integer_divide, store
from shelfrank.operators.joins import Lookup, find_hot_keys, join_lookup, salted_join
from shelfrank.session import get_stage_parallelism
from shelfrank.tasks import map_batches

GROUP_SIZE = 512

_TOKENS_PER_MEMBER = 1024
# Tokens of fewer sets than this count as equally rare, which keeps the table of frequencies small.
_COMMON_TOKEN_THRESHOLD = 4
_PAIRS_PER_SALT = 64
_TOKENS_PER_MATMUL = 4096
_EDGE_SCHEMA = "node long, other long, overlap long, combined long"


class TokenGroups:
    """The stored groups of ``sets`` (node, size, tokens, family, connected), as :func:`with_families` makes them."""

    def __init__(self, sets: DataFrame, threshold: Fraction, group_size: int):
        self.threshold = threshold
        self.group_size = group_size
        split = join_lookup(
            sets, _find_oversized_families(sets, group_size), "family", "left"
        )
        part = pmod(xxhash64("node"), coalesce("parts", lit(1))).alias("part")
        groups = split.groupBy("family", "connected", part).agg(
            F.min("node").alias("group"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            collect_list(struct("node", "size", "tokens")).alias("members"),
        )
        unions = {
            "union": array_distinct(flatten("members.tokens")),
            "probes": array_distinct(
                flatten(transform("members", lambda member: self._probes(member)))
            ),
        }
        self.groups = store(groups.withColumns(unions), "token_groups")

    def candidates(self, among: Column | None = None) -> DataFrame:
        """Each pair of groups (asking, group) that may hold a link, except within a connected family."""
        groups = self.groups if among is None else self.groups.filter(among)
        probes = materialize(
            groups.select(
                "family", "smallest", "largest", explode("probes").alias("token")
            )
            .groupBy("token", "family")
            .agg(F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
        )
        sizes_fit = self._needed(greatest("a.smallest", "b.smallest")) <= least(
            "a.largest", "b.largest"
        )
        neighbours = (
            probes.alias("a")
            .join(probes.alias("b").hint("merge"), "token")
            .filter((col("a.family") < col("b.family")) & sizes_fit)
            .select(col("a.family").alias("asking_family"), "b.family")
        )
        loose = groups.filter(~col("connected") & (col("part") > 0)).select(
            "family", "family"
        )
        names = Lookup(groups.select("family", "group"))
        asked = names.joined_to(neighbours.union(loose).distinct(), "family")
        asked = asked.select(
            col("asking_family").alias("family"),
            struct("family", "group").alias("asked"),
        )
        pairs = names.joined_to(asked, "family").filter(
            struct("family", "group") < col("asked")
        )
        return pairs.select(col("group").alias("asking"), "asked.group")

    def links(self, candidates: DataFrame, spanning: bool) -> DataFrame:
        """The links (node, other, overlap, combined) inside each group and between the ``candidates``.

        With ``spanning``, only enough pairs (node, other) to connect the same sets: fewer than one per set opened.
        """
        # Salts follow partitions, so the pairs of a much-asked group must lie in many.
        pairs = materialize(
            candidates.repartition(
                get_stage_parallelism(candidates.sparkSession), "asking", "group"
            )
        )

        def fetch(rows: DataFrame, by: str, *columns: Column | str) -> DataFrame:
            stored = self.groups.select(col("group").alias(by), *columns)
            return salted_join(
                rows, stored, by, "inner", find_hot_keys(pairs, by, _PAIRS_PER_SALT)
            )

        def may_link(query: Column) -> Column:
            bound = F.size(array_intersect("union", query.tokens))
            return bound >= self._needed(greatest(query["size"], col("smallest")))

        bounded = fetch(fetch(pairs, "group", "union", "smallest"), "asking", "members")
        # As a generator's output the bounds are not computed a second time for the filter.
        qualifying = bounded.select(
            "group", explode(array(F.filter("members", may_link))).alias("queries")
        )
        opened = fetch(
            qualifying.filter(F.size("queries") > 0), "group", "members"
        ).drop("group")
        inside = self.groups.select("members").filter(F.size("members") > 1)
        threshold = self.threshold

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for queries, members in zip(batch["queries"], batch["members"]):
                    links = _find_edges_between(
                        queries.values, members.values, threshold
                    )
                    yield pa.record_batch(
                        _to_star_edges(links["node"], links["other"])
                        if spanning
                        else links
                    )

        tiles = opened.unionByName(inside, allowMissingColumns=True)
        return map_batches(
            tiles, compare, "node long, other long" if spanning else _EDGE_SCHEMA
        )

    def _needed(self, size: Column) -> Column:
        return min_overlap(size, self.threshold)

    def _probes(self, member: Column) -> Column:
        return F.slice(
            member.tokens,
            1,
            (F.size(member.tokens) - self._needed(member["size"]) + 1).cast("int"),
        )


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """How many tokens a set of this size shares with any set that it links to."""
    return integer_divide(
        size * threshold.numerator + threshold.denominator - 1, threshold.denominator
    )


def with_families(sets: DataFrame) -> DataFrame:
    """Order the ``tokens`` of each set (node, size, tokens) from rare to common, and give it a ``family``.

    ``size`` also counts tokens that no other set has; those need not be listed. The family is the smallest of the
    tokens that are about as common as the set's median token. Near copies agree on it, because neither their own
    edits nor the boilerplate that they share with strangers have that frequency.
    """
    held = sets.select("node", "size", explode("tokens").alias("token"))
    common = (
        held.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") >= _COMMON_TOKEN_THRESHOLD)
    )
    entry = struct(
        coalesce("holders", lit(_COMMON_TOKEN_THRESHOLD // 2)).alias("holders"), "token"
    )
    counted = join_lookup(held, common, "token", "left")
    ranked = counted.groupBy("node", "size").agg(
        sort_array(collect_list(entry)).alias("ranked")
    )
    median = get("ranked", (F.size("ranked") / 2).cast("int")).holders
    typical = evaluate_once(
        median,
        lambda usual: F.filter(
            "ranked", lambda each: each.holders.between(usual / 2, usual * 2)
        ),
    )
    columns = {
        "tokens": col("ranked.token"),
        "family": array_min(typical.token),
        "connected": lit(False),
    }
    return store(ranked.withColumns(columns).drop("ranked"), "token_sets")


def find_all_edges(
    sets: DataFrame, threshold: Fraction, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Every pair of ``sets`` with a Jaccard similarity of at least ``threshold``, once."""
    matrix = TokenGroups(with_families(sets), threshold, group_size)
    return matrix.links(matrix.candidates(), spanning=False)


def find_spanning_edges(
    sets: DataFrame, threshold: Fraction, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Pairs (node, other) with the same connected components as :func:`all_links`.

    A crowd of near copies would cost the square of its size. So each group of a crowded family is first compared
    with the family's first group alone. Sets that this shows to be connected become one family, whose groups
    need not meet each other at all.
    """
    sets = with_families(sets)
    crowded = Lookup(_find_oversized_families(sets, group_size))
    if not crowded.count:
        matrix = TokenGroups(sets, threshold, group_size)
        return matrix.links(matrix.candidates(), spanning=True)
    known = _find_large_components(
        TokenGroups(
            crowded.joined_to(sets, "family", "left_semi"), threshold, group_size
        )
    )
    roots = known.union(known.select("root", "root").distinct())
    regrouped = join_lookup(sets, roots, "node", "left").withColumns(
        {"family": coalesce("root", "family"), "connected": col("root").isNotNull()}
    )
    matrix = TokenGroups(regrouped, threshold, group_size)
    return matrix.links(matrix.candidates(), spanning=True).union(known)


def _find_large_components(matrix: TokenGroups) -> DataFrame:
    """(node, root) for the large components that show when only first groups are asked."""
    is_first = col("part") == 0
    others = matrix.groups.filter(~is_first).select(
        "family", col("group").alias("asking")
    )
    spokes = join_lookup(
        others, matrix.groups.filter(is_first).select("family", "group"), "family"
    ).drop("family")
    roots = connected_components(
        matrix.links(spokes.unionByName(matrix.candidates(is_first)), spanning=True)
    )
    large = roots.groupBy("root").count().filter(col("count") >= matrix.group_size // 8)
    return join_lookup(roots, large, "root", "left_semi").select("node", "root")


def _find_oversized_families(sets: DataFrame, group_size: int) -> DataFrame:
    """The families with too many sets or tokens for one group, and the number of ``parts`` that each needs."""
    places = F.sum(greatest(col("size") / _TOKENS_PER_MEMBER, lit(1)))
    return (
        sets.groupBy("family")
        .agg(ceil(places / group_size).alias("parts"))
        .filter(col("parts") > 1)
    )


def _find_edges_between(
    queries: pa.StructArray | None, members: pa.StructArray, threshold: Fraction
) -> dict[str, np.ndarray]:
    """The links from ``queries`` to ``members``, or without queries those among the members."""
    asking = members if queries is None else queries
    nodes = asking.field("node").to_numpy()
    others = members.field("node").to_numpy()
    overlap = _intersection_sizes(asking.field("tokens"), members.field("tokens"))
    combined = (
        np.add.outer(asking.field("size").to_numpy(), members.field("size").to_numpy())
        - overlap
    )
    linked = overlap * threshold.denominator >= combined * threshold.numerator
    at = np.nonzero(np.triu(linked, 1) if queries is None else linked)
    return {
        "node": nodes[at[0]],
        "other": others[at[1]],
        "overlap": overlap[at],
        "combined": combined[at],
    }


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """The sizes of all intersections, as a product of incidence matrices over a few tokens at a time."""
    sides = [
        (len(sets), sets.value_parent_indices().to_numpy(), sets.flatten().to_numpy())
        for sets in (left, right)
    ]
    vocabulary = np.intersect1d(
        *(sorted_distinct(tokens) for _, _, tokens in sides), assume_unique=True
    )
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(vocabulary), _TOKENS_PER_MATMUL):
        one, other = (
            _build_incidence_matrix(
                *side, vocabulary[start : start + _TOKENS_PER_MATMUL]
            )
            for side in sides
        )
        overlap += (one @ other.T).astype(np.int64)
    return overlap


def _build_incidence_matrix(
    count: int, holders: np.ndarray, tokens: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    columns = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
    present = vocabulary[columns] == tokens
    matrix = np.zeros((count, len(vocabulary)), np.float32)
    matrix[holders[present], columns[present]] = 1
    return matrix


def _to_star_edges(nodes: np.ndarray, others: np.ndarray) -> dict[str, np.ndarray]:
    """Each node of the given links paired with the smallest node that they connect it to."""
    names = sorted_distinct(np.concatenate([nodes, others]))
    ends = np.searchsorted(names, [nodes, others])
    root = np.arange(len(names))
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        ends = root[ends]
    hooked = np.flatnonzero(root != np.arange(len(names)))
    return {"node": names[hooked], "other": names[root[hooked]]}
