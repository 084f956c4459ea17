"""Test reusable operators against Spark or Python reference implementations, and check partition balance under skew."""

import random
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from assayloom.errors import ValidationError
from assayloom.operators import combine
from assayloom.operators.components import find_component_roots
from assayloom.operators.conform import conform_to_schema, with_defaults
from assayloom.operators.dedupe import (
    get_earliest_records,
    get_latest_records,
    exclude_keys,
)
from assayloom.operators.histogram import histogram
from assayloom.operators.lookup import (
    fits_broadcast,
    lookup,
    prefilter_lookup,
    left_join_children,
)
from assayloom.operators.mutations import delete_by_keys, delete_where, update_where
from assayloom.operators.numbering import number_rows, number_rows_within_groups
from assayloom.operators.outliers import sigma_clipped_stats
from assayloom.operators.validation import Constraints, find_constraint_violations
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    measure_shuffle_bytes,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 and the null key each hold about a third of the rows."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return spark.range(6000).select(
        row_id.alias("arrival_no"), key.alias("key"), (row_id * 7919 % 101).alias("x")
    )


@pytest.fixture
def dimension(spark):
    return spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("detail")
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(
    skewed, dimension, as_if_large, how
):
    joined_df = lookup(skewed, {"key": dimension}, how)
    expected_df = skewed.join(dimension, "key", how)
    assert_same_rows(
        collect_tuples(joined_df, *expected_df.columns), expected_df.collect()
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        largest_partition_fraction(joined_df)
        < 0.3
        < largest_partition_fraction(expected_df)
    )


def test_dimension_is_broadcast_only_within_size_threshold(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    large_df = spark.range(200_000).select(
        F.col("id").alias("key"), F.md5(F.col("id").cast("string")).alias("detail")
    )
    assert not fits_broadcast(large_df)
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup(skewed, {"key": large_df})
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, {"key": large_df.filter("key < 10")})
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_plain_joins(skewed, dimension, as_if_large, how):
    sparse_df = skewed.withColumn("x", F.when(F.col("x") < 30, F.col("x")))
    other_dimension_df = dimension.toDF("x", "other")
    joined_df = lookup(
        sparse_df, {"key": dimension, "x": other_dimension_df}, how, sparse=True
    )
    expected_df = sparse_df.join(dimension, "key", how).join(
        other_dimension_df, "x", how
    )
    assert_same_rows(
        collect_tuples(joined_df, *expected_df.columns), expected_df.collect()
    )


@pytest.mark.parametrize(
    ("how", "listed"),
    [("inner", "true"), ("inner", "key > 0"), ("inner", "key < 0"), ("left", "true")],
)
def test_sorted_lookup_matches_sorted_join_and_balances_partitions(
    spark, skewed, dimension, as_if_large, how, listed
):
    nulls_df = spark.createDataFrame(
        [(None, 1), (7, None)], dimension.schema.simpleString()
    )
    lookup_df = dimension.union(nulls_df).filter(listed)
    sort_columns = ["key", "x", "arrival_no"]
    joined_df = lookup(skewed, {"key": lookup_df}, how, order_by=sort_columns)
    expected_df = skewed.join(lookup_df, "key", how).orderBy(sort_columns)
    assert sorted(joined_df.columns) == sorted(expected_df.columns)
    assert collect_tuples(joined_df, *expected_df.columns) == collect_tuples(
        expected_df
    )
    assert expected_df.isEmpty() or largest_partition_fraction(joined_df) < 0.2


def test_prefilter_lookup_keeps_all_referenced_rows(spark, skewed, as_if_large):
    pairs_df = spark.createDataFrame(
        [(0, None), (0, 7), (None, 9999)], "a long, b long"
    )
    filtered_df = prefilter_lookup(
        skewed, "key", [pairs_df, spark.range(7, 9)], ["arrival_no"]
    )
    assert_same_rows(
        collect_tuples(filtered_df, *skewed.columns),
        skewed.filter("key IN (0, 7, 8)").collect(),
    )


def test_parents_without_children_appear_once(skewed, dimension, as_if_large):
    joined_df = left_join_children(dimension, skewed, "key", "arrival_no")
    expected_df = dimension.join(skewed, "key", "left")
    assert_same_rows(
        collect_tuples(joined_df, *expected_df.columns), expected_df.collect()
    )
    assert largest_partition_fraction(joined_df) < 0.3


def test_deduplication_reduces_rows_before_shuffle(skewed):
    assert_same_rows(
        collect_tuples(get_latest_records(skewed, "key"), "key", "arrival_no"),
        skewed.dropna().groupBy("key").max("arrival_no").collect(),
    )
    pre_shuffle_plan = get_physical_plan(get_earliest_records(skewed, "key")).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_exclude_keys_joins_after_deduplication(skewed, dimension):
    unmatched_df = exclude_keys(get_earliest_records(skewed, "key"), dimension, "key")
    assert sorted(row.key for row in unmatched_df.collect()) == list(range(1, 500, 2))
    plan = get_physical_plan(unmatched_df)
    assert plan.index("Join") < plan.index("WindowGroupLimit")


def test_row_numbers_are_contiguous_and_sorted(skewed, as_if_large):
    numbered_df = number_rows(skewed, [F.desc("x"), "arrival_no"], "n", start=2**40)
    expected = sorted(
        collect_tuples(skewed, "x", "arrival_no"), key=lambda row: (-row[0], row[1])
    )
    assert collect_tuples(numbered_df, "n", "x", "arrival_no") == [
        (2**40 + index, *row) for index, row in enumerate(expected)
    ]
    assert largest_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize("size", [0, 1, 5, 8, 9, 6000])
def test_numbering_within_groups_matches_window_functions(skewed, as_if_large, size):
    df = skewed.filter(F.col("arrival_no") < size).withColumn(
        "x", F.nullif("x", F.lit(3))
    )
    window = Window.partitionBy("key").orderBy(F.desc("arrival_no"))
    expected_df = df.select("*", F.row_number().over(window), F.lag("x").over(window))
    numbered_df = number_rows_within_groups(
        df, ["key"], [F.desc("arrival_no")], "n", previous={"before": "x"}
    )
    assert_same_rows(numbered_df.collect(), expected_df.collect())


def test_numbering_small_groups_shuffles_same_bytes_as_plain_window(
    skewed, as_if_large
):
    df = skewed.withColumn("x", F.nullif("x", F.lit(3)))
    window = Window.partitionBy("key", "x").orderBy("arrival_no")
    expected_df = df.select(
        "*", F.row_number().over(window) + (2**40 - 1), F.lag("arrival_no").over(window)
    )
    numbered_df = number_rows_within_groups(
        df, ["key", "x"], ["arrival_no"], "n", 2**40, {"before": "arrival_no"}
    )
    assert_same_rows(numbered_df.collect(), expected_df.collect())
    assert measure_shuffle_bytes(numbered_df) == measure_shuffle_bytes(expected_df)


def test_numbering_splits_hot_key_across_partitions(skewed, as_if_large):
    assert (
        largest_partition_fraction(
            number_rows_within_groups(
                skewed.withColumn("key", F.col("x") * 0), ["key"], ["arrival_no"], "n"
            )
        )
        < 0.2
    )


def test_row_numbers_and_salts_are_stable_after_shuffle_output_loss(
    spark, skewed, dimension, as_if_large
):
    numbered_df = number_rows_within_groups(skewed, ["key"], ["arrival_no"], "n")
    joined_df = lookup(numbered_df, {"key": dimension})
    expected = joined_df.collect()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [0, 1, 5, 10, 10, None],
            [(0, 0.0, 2.5, 2), (2, 5.0, 7.5, 1), (3, 7.5, 10.0, 2)],
        ),
        ([4, 4], [(0, 4.0, 4.0, 2)]),
        ([None], []),
        ([2**62, 2**62 + 1], [(0, 2.0**62, 2.0**62, 1), (3, 2.0**62, 2.0**62, 1)]),
        (
            [-(2**63), 2**63 - 1],
            [(0, -(2.0**63), -(2.0**62), 1), (3, 2.0**62, 2.0**63, 1)],
        ),
    ],
)
def test_histogram(spark, values, expected):
    assert_same_rows(
        histogram(spark.createDataFrame(values, "bigint"), "value", 4).collect(),
        expected,
    )


def test_connected_components_of_long_chains_and_large_stars(spark, as_if_large):
    nodes = random.Random(3).sample(range(-500, 5000), 400)
    chain = nodes[:120]
    star = nodes[120:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        tuple(pair),
        tuple(pair[::-1]),
        (9999, 9999),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        find_component_roots(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect(),
        expected,
    )


def test_sigma_clipping_matches_reference(spark):
    rng = random.Random(5)
    groups = {
        "layers": [round(rng.gauss(0, 1), 1) for _ in range(300)]
        + [10.0**power for power in range(1, 12, 2)],
        "far from zero": [1e9 + rng.randrange(10) for _ in range(50)] + [1e9 + 500],
        "one outlier": [0.1] * 20 + [7.0],
        "constant": [0.1] * 3,
        "single": [2.0],
    }
    expected = []
    for name, values in groups.items():
        inliers, iterations = brute_force.sigma_clip(values)
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (
                name,
                len(values),
                iterations,
                len(inliers),
                statistics.fmean(inliers),
                stddev,
            )
        )
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, x double",
    )
    assert_same_rows(sigma_clipped_stats(df, "name", "x", 3).collect(), expected)


def test_count_mismatched_pairs_matches_pairwise_comparison(spark, as_if_large):
    left = [("hot", value % 700) for value in range(900)] + [
        ("hot", None),
        ("left only", 1),
        (None, 1),
    ]
    right = [("hot", value) for value in range(0, 600, 2)] + [
        ("hot", None),
        ("hot", 0),
        (None, 2),
    ]
    expected_counts = Counter(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key and a != b
    )
    input_dfs = spark.createDataFrame(left, "key string, a int"), spark.createDataFrame(
        right, "key string, b int"
    )
    counts_df = combine.count_mismatched_pairs(*input_dfs, "key", "a", "b")
    assert Counter(collect_tuples(counts_df)) == Counter(
        (*pair, count) for pair, count in expected_counts.items()
    )
    assert largest_partition_fraction(counts_df) < 0.6


def test_conform_to_schema_normalizes_column_names_and_types(spark):
    raw_df = spark.sql(
        "SELECT '7.0' AS ` Order_ID`, 2.5D AS patient, TIMESTAMP '2026-01-01 00:00:00Z' AS AT, 'nan' AS bound, 1 AS x"
    )
    conformed_df = conform_to_schema(
        raw_df,
        "order_id bigint, patient bigint, at timestamp_ntz, bound double, absent string",
    )
    assert collect_tuples(conformed_df) == [(7, None, datetime(2026, 1, 1), None, None)]
    with pytest.raises(ValidationError, match="status"):
        conform_to_schema(spark.sql("SELECT 1 AS status, 2 AS `Status `"), "status int")


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    defaults = {"a": F.lit("default"), "b": F.lit("default")}
    filled_df = with_defaults(
        spark.sql("SELECT CAST(NULL AS string) AS a"),
        "a string, b string, c int",
        defaults,
    )
    assert collect_tuples(filled_df) == [(None, "default", None)]


def test_mutations_use_original_values_and_skip_null_conditions(spark):
    df = spark.createDataFrame([(1, 2), (None, 3), (0, 4)], "a int, b int")
    assert collect_tuples(
        update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    ) == [(2, 1), (None, 3), (0, 4)]
    assert collect_tuples(delete_where(df, F.col("a") > 0)) == [(None, 3), (0, 4)]
    assert collect_tuples(delete_by_keys(df, df.select("a"), spread_by=["b"])) == [
        (None, 3)
    ]


def test_primary_key_can_also_be_foreign_key(spark):
    df = spark.createDataFrame(
        [(1, 0), (2, 0), (3, 7), (4, None)], "row int, id bigint"
    )
    violations_df = find_constraint_violations(
        df, "row", Constraints("id", ["id"], {"id": spark.range(2)})
    )
    assert_same_rows(
        violations_df.collect(),
        [(2, "primary_key", "id"), (3, "foreign_key", "id"), (4, "not_null", "id")],
    )
