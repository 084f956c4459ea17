"""Exact Jaccard self-join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Two similar sets must share a shingle in their prefixes, which hold their rarest shingles. Extending both prefixes
by ``k`` guarantees ``k`` more shared shingles. Each document extends its prefix while the estimated savings in
verification outweigh the cost of scanning more posting list entries.

Identical sets are deduplicated before the join. Near duplicates would still produce quadratically many pairs, so
the sets on a long posting list are first verified against a leader, and those that fail are retried against another.
Sets connected this way form a star cluster and are never paired with each other. All other pairs go through the
prefix filter, so connectivity is preserved.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from itertools import count
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayloom.llm.frames import (
    with_arrow_columns,
    join_aggregates,
    settle,
    unique_column_name,
)
from assayloom.llm.shingle_sets import ShingleSets, with_prefixes
from assayloom.operators.components import find_component_roots
from assayloom.operators.conform import create_empty_df
from assayloom.operators.dedupe import keep_first
from assayloom.operators.lookup import find_hot_keys, salted_join

MAX_MATCHES = 8
# A posting list is long (flagged as ``crowded``) if its shingle occurs in more than this many prefixes.
LONG_POSTING_LIST_THRESHOLD = 8
# Another round of leader selection is worthwhile if the long posting lists would yield more pairs per entry than this.
PAIRS_PER_ENTRY = 16
# Cost of fetching and comparing one shingle, relative to scanning one posting list entry.
VERIFY_COST = 0.05


class JaccardJoin(NamedTuple):
    """Result of a Jaccard self-join.

    ``members``: ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same non-empty set.
    ``links``: ``doc_a``, ``doc_b`` and ``similarity``, between representatives of different sets.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    all_links: bool = True,
) -> JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    See ``ShingleSets`` for how sets are built. The number of links grows quadratically with the size of a
    near-duplicate group. Set ``all_links=False`` to omit links between documents already known to be connected.

    ``members`` has one row per input row, including duplicates. Only ``doc_id`` and ``text`` are read. Null or blank
    texts have no shingles and no links. Rows with a null id get a shingle count but no links. Texts are not truncated.
    """
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    summaries = with_prefixes(texts, shingle_words, exact_threshold, MAX_MATCHES).drop(
        "text"
    )
    summaries = settle(summaries.withColumn("set_id", F.monotonically_increasing_id()))

    is_eligible = F.col("doc_id").isNotNull() & (F.col("size") > 0)
    distinct_sets = keep_first(
        summaries.filter(is_eligible), ["digest"], ["doc_id", "set_id"]
    )
    plans = settle(
        _plan_prefixes(
            settle(_filter_prefix_entries(distinct_sets, exact_threshold)),
            exact_threshold,
        )
    )
    candidate_keys = summaries.select("set_id", "doc_id", "text_hash").join(
        plans, "set_id", "left_semi"
    )
    # Deduplicating on the join keys would prevent AQE from splitting partitions skewed by a heavily duplicated row.
    sources = settle(
        texts.join(candidate_keys, ["doc_id", "text_hash"]).dropDuplicates(["set_id"])
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return settle(_verify(settle(pairs), sources, shingle_words, exact_threshold))

    if all_links:
        links = verify_pairs(
            _candidate_pairs(plans.withColumn("star", F.col("set_id")), exact_threshold)
        )
    else:
        leader_links, clusters = _build_star_clusters(
            plans, verify_pairs, exact_threshold
        )
        links = reduce(
            DataFrame.union,
            leader_links,
            verify_pairs(
                _candidate_pairs(_with_stars(plans, clusters), exact_threshold)
            ),
        )

    doc_digests = summaries.select("doc_id", "size", "digest")
    representatives = (
        doc_digests.filter(is_eligible)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("representative"))
    )
    members = join_aggregates(
        doc_digests.filter(is_eligible), representatives, "digest"
    ).unionByName(doc_digests.filter(~is_eligible), True)
    pair_cols = "doc_a", "doc_b"
    return JaccardJoin(
        members.select("doc_id", F.col("size").alias("n_shingles"), "representative"),
        links.select(
            F.least(*pair_cols).alias("doc_a"),
            F.greatest(*pair_cols).alias("doc_b"),
            "similarity",
        ),
    )


def count_links(join_result: JaccardJoin) -> DataFrame:
    """Return ``members`` with ``n_links``, the number of other rows each is similar to. Requires ``all_links=True``.

    Rows with identical sets count as links, but their pairs are never materialised.
    """
    members = settle(join_result.members)
    member_counts = members.groupBy("representative").agg(F.count("*").alias("copies"))
    symmetric_links = join_result.links.selectExpr(
        "stack(2, doc_a, doc_b, doc_b, doc_a) AS (partner, representative)"
    )
    neighbour_counts = join_aggregates(
        symmetric_links, member_counts, "representative"
    ).select("partner", "copies")
    grouped_counts = (
        member_counts.withColumn("copies", F.col("copies") - 1)
        .union(neighbour_counts)
        .groupBy("representative")
    )
    counted = join_aggregates(
        members, grouped_counts.agg(F.sum("copies").alias("n_links")), "representative"
    )
    return (
        members.filter("representative IS NULL")
        .withColumn("n_links", F.lit(0))
        .unionByName(counted)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Edge cases are handled as in ``jaccard_join``. Rows with the same id share a component; null ids have none.
    """
    members, links = jaccard_join(docs, shingle_words, threshold, all_links=False)
    members = settle(members)
    roots = find_component_roots(
        links.select("doc_a", "doc_b").union(members.select("doc_id", "representative"))
    )
    grouped = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return grouped.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by text in descending order. Blank texts and null ids are not grouped and are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    temp_col = unique_column_name(docs, "helper")
    duplicate_ids = settle(
        groups.filter("doc_id != component_id")
        .select(F.col("doc_id").alias(temp_col))
        .distinct()
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text")))
    first_per_id = (
        docs.filter("doc_id IS NOT NULL")
        .withColumn(temp_col, row_num)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )
    # Avoid an anti join: Spark would push it below the deduplication and send all rows of a hot id to one task.
    deduplicated = first_per_id.join(
        duplicate_ids, F.col("doc_id") == F.col(temp_col), "left"
    ).filter(F.col(temp_col).isNull())
    return deduplicated.drop(temp_col).union(docs.filter("doc_id IS NULL"))


def _min_overlap(size: Column, other_size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles that sets of these sizes must share to meet the threshold."""
    divisor = threshold.numerator + threshold.denominator
    return F.call_function(
        "div", (size + other_size) * threshold.numerator + divisor - 1, F.lit(divisor)
    )


def _max_missing_shingles(other_size: Column, threshold: Fraction) -> Column:
    """Return how many of a set's shingles can be missing from a similar set of at least ``other_size``."""
    size = F.col("size")
    upper_bound = F.call_function(
        "div",
        size * (threshold.denominator - threshold.numerator),
        F.lit(threshold.denominator),
    )
    return F.least(size - _min_overlap(size, other_size, threshold), upper_bound)


def _index_prefix_length(threshold: Fraction) -> Column:
    """Return the longest prefix needed against sets of equal or greater size. Every match lies in one such prefix."""
    return F.least(
        _max_missing_shingles(F.col("size"), threshold) + MAX_MATCHES, "size"
    )


def _filter_prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode prefixes into entries and prune those that cannot match another, which is the vast majority.

    To avoid skew, frequent shingles are salted by set id and bypass the filter.
    """
    entries = sets.select(
        "set_id", "size", "n_rare", F.posexplode("prefix").alias("place", "shingle")
    )
    entries = entries.withColumn(
        "spread", F.when(F.col("place") >= F.col("n_rare"), F.col("set_id"))
    )
    window = Window.partitionBy("shingle", "spread")
    can_match = (F.count("*").over(window) > 1) & F.max(
        F.col("place") < _index_prefix_length(threshold)
    ).over(window)
    filtered = entries.withColumn("can_match", can_match).filter(
        "can_match OR spread IS NOT NULL"
    )
    return filtered.select("set_id", "size", "place", "shingle")


def _plan_prefixes(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sorted entries and the lowest-cost required prefix overlap (``matches``) for each matchable set.

    The scan cost of a prefix is the total length of its posting lists. A candidate must appear on ``matches`` of
    them, so that length divided by ``matches`` bounds the number of candidates to verify. An entry is in the prefix
    once ``matches`` reaches its ``from_matches``, which is derived from the smallest set on its posting list.
    """
    in_index_prefix = F.col("place") < _index_prefix_length(threshold)
    posting_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.count_if(in_index_prefix).alias("short_holders"),
        F.min("size").alias("smallest"),
    )
    entries = join_aggregates(
        entries, posting_stats.filter("holders > 1 AND short_holders > 0"), "shingle"
    ).withColumns(
        {
            "from_matches": F.col("place")
            - _max_missing_shingles(F.col("smallest"), threshold)
            + 1,
            "rivals": F.when(in_index_prefix, F.col("holders") - 1).otherwise(
                F.col("short_holders")
            ),
        }
    )

    def estimate_cost(n_matches: int) -> Column:
        scan_cost = F.sum(
            F.when(F.col("from_matches") <= n_matches, F.col("rivals")).otherwise(0)
        )
        cost = scan_cost + VERIFY_COST * F.col("size") * F.floor(scan_cost / n_matches)
        return F.struct(cost.alias("cost"), F.lit(n_matches).alias("matches"))

    entry = F.struct(
        "place",
        "shingle",
        "from_matches",
        (F.col("holders") > LONG_POSTING_LIST_THRESHOLD).alias("crowded"),
    )
    plans = entries.groupBy("set_id", "size").agg(
        F.least(*map(estimate_cost, range(1, MAX_MATCHES + 1)))["matches"].alias(
            "matches"
        ),
        F.sort_array(
            F.collect_list(F.when(F.col("from_matches") <= MAX_MATCHES, entry))
        ).alias("entries"),
    )
    return plans.filter(
        F.size("entries")
        >= F.least(
            F.col("size") - _max_missing_shingles(F.lit(0), threshold),
            F.lit(MAX_MATCHES),
        )
    )


def _build_star_clusters(
    plans: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
) -> tuple[list[DataFrame], DataFrame]:
    """Return each round's verified links and a cluster id (``star``) per ``set_id``, shared only by connected sets.

    The first round picks the most typical set on each long posting list as its leader. That set may be an excerpt or
    a variant that is not similar to the rest, so sets outside the list's largest cluster are retried against leaders
    chosen by hash, as long as each round halves the remaining pairs. A round verifies at most one pair per set.
    """
    scored_sets = plans.withColumn(
        "shingles", F.filter("entries", lambda entry: entry["crowded"])["shingle"]
    )
    scored_sets = scored_sets.withColumn(
        "typicality", F.size("shingles") / F.col("size")
    )
    leader_links = []
    clusters = create_empty_df(plans.sparkSession, "set_id long, star long")
    prev_n_pairs = inf
    for round_idx in count():
        entries = _with_stars(scored_sets, clusters).withColumn(
            "shingle", F.explode("shingles")
        )
        posting_stats = settle(
            _elect_leaders(
                entries,
                (
                    F.xxhash64("set_id", F.lit(round_idx))
                    if round_idx
                    else F.col("typicality")
                ),
            )
        )
        if round_idx:
            agg_exprs = F.sum(F.col("strays") * F.col("holders").cast("double")), F.sum(
                "holders"
            )
            n_pairs, n_entries = posting_stats.agg(*agg_exprs).first()
            if (
                not n_pairs
                or not PAIRS_PER_ENTRY * n_entries < n_pairs <= prev_n_pairs / 2
            ):
                return leader_links, clusters
            prev_n_pairs = n_pairs
        leader_links.append(
            verify_pairs(_select_leader_candidates(entries, posting_stats, threshold))
        )
        clusters = _merge_into_leader_stars(clusters, leader_links[-1])


def _with_stars(sets: DataFrame, clusters: DataFrame) -> DataFrame:
    return sets.join(clusters, "set_id", "left").withColumn(
        "star", F.coalesce("star", "set_id")
    )


def _elect_leaders(entries: DataFrame, score: Column) -> DataFrame:
    """Select the highest-scoring set on each posting list as its ``leader``.

    Also return the list's length (``holders``), largest cluster (``home``) and count of sets outside it (``strays``).
    """
    leader = F.max(F.struct(score.alias("merit"), "size", "set_id", "star"))
    cluster_stats = entries.groupBy("shingle", "star").agg(
        F.count("*").alias("count"), leader.alias("leader")
    )
    return cluster_stats.groupBy("shingle").agg(
        F.sum("count").alias("holders"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.max(F.struct("count", "leader"))["leader"]["star"].alias("home"),
        F.max("leader").alias("leader"),
    )


def _select_leader_candidates(
    entries: DataFrame, posting_stats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set ``a`` outside a posting list's largest cluster with its most frequent leader ``b``.

    Only leaders that belong to a different cluster and pass the length filter are considered.
    """
    sizes = F.col("size"), F.col("leader.size")
    candidates = entries.join(posting_stats, "shingle").filter(
        "star != home AND star != leader.star"
    )
    candidates = candidates.filter(F.least(*sizes) >= _min_overlap(*sizes, threshold))
    return candidates.groupBy(F.col("set_id").alias("a")).agg(
        F.mode("leader.set_id", deterministic=True).alias("b")
    )


def _merge_into_leader_stars(clusters: DataFrame, leader_links: DataFrame) -> DataFrame:
    """Reassign each set ``a`` to the cluster of its leader ``b``.

    Two rounds of pointer jumping resolve short chains; longer chains simply remain split across clusters.
    """
    reassigned = leader_links.select("a", "b").toDF("set_id", "star")
    clusters = reassigned.union(clusters.join(reassigned, "set_id", "left_anti"))
    for _ in range(2):
        resolved = _with_stars(clusters.toDF("follower", "set_id"), clusters)
        clusters = settle(resolved.select(F.col("follower").alias("set_id"), "star"))
    return clusters


def _candidate_pairs(plans: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-cluster pairs (``a``, ``b``) whose prefix overlap meets the lower of their plans' requirements.

    Only entries outside a posting list's largest cluster probe that list, so intra-cluster pairs are never generated.

    The first shingles shared by similar sets are entries of both. Any shingle that precedes such a match but is not
    an entry therefore cannot be shared, and ``shareable`` is the set size minus those shingles. Later shingles cannot
    be ruled out, as they may lie beyond the other set's prefix.
    """
    entries = plans.select(
        "set_id",
        "size",
        "matches",
        "star",
        F.posexplode("entries").alias("earlier", "entry"),
    )
    entries = entries.filter("entry.from_matches <= matches").selectExpr(
        "set_id",
        "size",
        "matches",
        "star",
        "entry.shingle",
        "entry.place",
        "size - entry.place + earlier AS shareable",
    )
    posting_stats = entries.groupBy("shingle", "star").count().groupBy("shingle")
    posting_stats = posting_stats.agg(
        F.count("*").alias("stars"),
        F.max(F.struct("count", "star"))["star"].alias("home"),
    )
    entries = join_aggregates(entries, posting_stats.filter("stars > 1"), "shingle")
    entries = settle(
        entries.withColumn("at_home", F.col("star") == F.col("home")).drop(
            "stars", "home"
        )
    )

    min_overlap = _min_overlap(F.col("x.size"), F.col("y.size"), threshold)
    min_matches = F.least("x.matches", "y.matches", min_overlap)
    join_condition = F.expr(
        "x.shingle = y.shingle AND x.star != y.star AND (y.at_home OR x.set_id < y.set_id)"
    )
    for side in "xy":
        size, max_overlap, position = (
            F.col(f"{side}.{name}") for name in ("size", "shareable", "place")
        )
        join_condition &= (max_overlap >= min_overlap) & (
            position < size - min_overlap + min_matches
        )
    joined = (
        entries.filter("NOT at_home")
        .alias("x")
        .join(entries.alias("y"), join_condition)
    )
    # The largest cluster varies by posting list, so a pair can appear in both orders.
    pair_cols = "x.set_id", "y.set_id"
    pair_counts = joined.groupBy(
        F.least(*pair_cols).alias("a"),
        F.greatest(*pair_cols).alias("b"),
        min_matches.alias("needed"),
    ).count()
    return pair_counts.filter("count >= needed").select("a", "b")


def _verify(
    pairs: DataFrame, sources: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the threshold.

    Texts are smaller than their shingle sets, so the texts are shuffled and the sets are rebuilt after the join.
    """
    hot_keys = find_hot_keys(pairs, ["a", "b"])
    for side in "ab":
        source = sources.select("set_id", "doc_id", "text").toDF(
            side, f"doc_{side}", f"text_{side}"
        )
        pairs = salted_join(pairs, source, side, hot_keys[side], ["a", "b"], "inner")

    def compute_overlap(texts_a: pa.Array, texts_b: pa.Array) -> dict[str, np.ndarray]:
        sets_a = ShingleSets(texts_a, width)
        sets_b = ShingleSets(texts_b, width)
        overlap = np.array(
            [
                len(np.intersect1d(*pair, assume_unique=True))
                for pair in zip(sets_a.each(), sets_b.each())
            ]
        )
        return {"shared": overlap, "total": sets_a.sizes + sets_b.sizes - overlap}

    compared = with_arrow_columns(
        pairs, compute_overlap, ["text_a", "text_b"], "shared long, total long"
    )
    similar = compared.filter(
        F.col("shared") * threshold.denominator >= F.col("total") * threshold.numerator
    )
    return similar.select(
        "a",
        "b",
        "doc_a",
        "doc_b",
        (F.col("shared") / F.col("total")).alias("similarity"),
    )
