"""Test that the generic operators match Spark or Python reference results while mitigating data skew."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from pitwall.operators.batches import split_into_batches
from pitwall.operators.components import group_members
from pitwall.operators.joins import join_in_order, join_skewed
from pitwall.operators.ordering import max_row_per_key, number_rows, sort_evenly
from pitwall.operators.sizing import find_hot_keys
from pitwall.operators.walks import with_running_columns
from tests.comparison import (
    to_multiset,
    max_partition_fraction,
    get_physical_plan,
    to_tuples,
)

NUM_ROWS = 40_000


@pytest.fixture
def skewed(spark):
    """Half of the rows have key 0 and a quarter have a null key."""
    key = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(key, "id")


@pytest.fixture
def lookup(spark):
    """Two rows per key for half of the keys, plus one null-key row. The key type is narrower than in `skewed`."""
    return spark.range(1001).selectExpr(
        "int(if(id < 1000, id % 500, NULL)) AS key", "id AS payload"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_with_balanced_partitions(skewed, lookup, how):
    salted = join_skewed(skewed, lookup, "key", how)
    plain = skewed.join(lookup, "key", how)
    assert salted.columns == plain.columns
    assert to_multiset(salted) == to_multiset(plain)
    assert max_partition_fraction(plain) > 0.6
    assert max_partition_fraction(salted) < 0.35


@pytest.mark.parametrize("planning", ["spark", "as_if_large"])
@pytest.mark.parametrize(
    "place", ["-id", "key", "9223372036854775807 - id % 3", "bigint(NULL)"]
)
def test_ordered_join_matches_sorted_plain_join_with_balanced_partitions(
    request, skewed, lookup, planning, place
):
    request.getfixturevalue(planning)
    df = skewed.selectExpr("key", f"{place} AS place")
    ordered = join_in_order(df, lookup, "key", "place")
    actual = to_tuples(ordered)
    assert actual == sorted(actual, key=lambda row: (row[1] is not None, row[1]))
    assert to_multiset(actual) == to_multiset(df.join(lookup, "key"))
    assert max_partition_fraction(ordered) < 0.35


def test_ordered_join_returns_no_rows_for_empty_input(skewed, lookup):
    assert to_tuples(join_in_order(skewed.filter("id < 0"), lookup, "key", "id")) == []


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("partitions", "payload"), [(1, "id"), (32, "7L AS id"), (32, "'copy' AS text")]
)
def test_salted_join_balances_single_partition_input_and_duplicate_rows(
    spark, lookup, partitions, payload
):
    df = spark.range(NUM_ROWS, numPartitions=partitions).selectExpr(
        "id div 39000 AS key", payload
    )
    salted = join_skewed(df, lookup, "key")
    assert to_multiset(salted) == to_multiset(df.join(lookup, "key"))
    assert max_partition_fraction(salted) < 0.35


def test_small_lookup_is_broadcast_without_salting(skewed, lookup):
    plan = get_physical_plan(join_skewed(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_uniform_keys_are_joined_without_salting_or_broadcast(spark, lookup):
    plan = get_physical_plan(
        join_skewed(spark.range(NUM_ROWS).toDF("key"), lookup, "key")
    )
    assert "Broadcast" not in plan and "_salt" not in plan


def test_rejects_join_types_that_would_duplicate_replicated_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="how must be"):
        join_skewed(skewed, lookup, "key", "full")


def test_find_hot_keys_returns_row_fractions(skewed):
    assert sorted(find_hot_keys(skewed, ["key"]).values()) == pytest.approx(
        [0.25, 0.5], abs=0.08
    )
    assert find_hot_keys(skewed.limit(0), ["key"]) == {}


def reference_walk(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, order, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((order, value))
    expected = []
    for key, members in groups.items():
        last_non_null = None
        for position, (order, value) in enumerate(members, start=1):
            next_order = members[position][0] if position < len(members) else None
            expected.append((key, order, value, position, last_non_null, next_order))
            last_non_null = last_non_null if value is None else value
    return expected


@pytest.fixture
def sparse(skewed):
    """Rows with values so sparse that some slices of a group contain only nulls."""
    return skewed.selectExpr(
        "key", "id", "if(id % 4001 = 0, string(id), NULL) AS value"
    )


def test_running_columns_use_single_window_for_small_input(sparse):
    actual = with_running_columns(sparse, ["key"], "id", "value")
    assert to_multiset(actual) == to_multiset(reference_walk(to_tuples(sparse)))
    assert "Join" not in get_physical_plan(actual)


@pytest.mark.usefixtures("as_if_large")
def test_running_columns_split_hot_key_across_partitions(sparse):
    actual = with_running_columns(sparse, ["key"], "id", "value")
    assert to_multiset(actual) == to_multiset(reference_walk(to_tuples(sparse)))
    assert max_partition_fraction(actual.filter("position > 0")) < 0.3


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_running_columns_without_keys_treat_all_rows_as_one_group(spark, count):
    actual = with_running_columns(spark.range(count), [], "id")
    assert to_multiset(actual) == to_multiset(
        [row[2:] for row in reference_walk([(0, i, i) for i in range(count)])]
    )


@pytest.mark.usefixtures("as_if_large")
def test_sort_splits_equal_keys_across_partitions(skewed):
    ordered = sort_evenly(skewed, F.desc("key"))
    keys = [-1 if key is None else key for key, _ in to_tuples(ordered)]
    assert len(keys) == NUM_ROWS and keys == sorted(keys, reverse=True)
    assert max_partition_fraction(ordered) < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_are_consecutive_and_follow_sort_order(skewed):
    row_numbers, keys, ids = zip(*to_tuples(number_rows(skewed.fillna(-1), "key")))
    assert row_numbers == tuple(range(1, NUM_ROWS + 1))
    assert list(keys) == sorted(keys) and sorted(ids) == list(range(NUM_ROWS))


def test_max_row_per_key_preserves_nulls_and_breaks_ties_deterministically(spark):
    rows = [
        (1, None, "z"),
        (1, 5, None),
        (1, 4, "y"),
        (2, 1, "a"),
        (2, 1, "b"),
        (None, 0, "n"),
    ]
    for input_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(input_rows, "key int, rank int, note string")
        max_rows = max_row_per_key(df, ["key"], ["rank"], F.count("*").alias("rows"))
        assert to_multiset(max_rows) == to_multiset(
            [(1, 5, None, 3), (2, 1, "b", 2), (None, 0, "n", 1)]
        )


def test_batches_contain_each_row_once_in_arrival_order(skewed):
    batches = [
        to_tuples(batch) for batch in split_into_batches(skewed, F.col("key"), 3)
    ]
    assert to_multiset(sum(batches, [])) == to_multiset(skewed)
    first, second, third = (
        [-1 if key is None else key for key, _ in batch] for batch in batches
    )
    assert max(first) < min(second) and max(second) < min(third)


@pytest.mark.parametrize("block_edges", [150, 10_000])
def test_finds_connected_components_in_long_chains_and_star_graphs(spark, block_edges):
    ids = Random(5).sample(range(-(2**40), 2**40), 1000)
    chain = ids[:500]
    star = ids[500:900]
    isolated_nodes = ids[900:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    members = spark.createDataFrame(
        [(node, node) for node in ids], "id bigint, node bigint"
    )
    grouped = group_members(
        members,
        spark.createDataFrame(edges, "source bigint, target bigint"),
        block_edges,
    )
    groups = [chain, star, *([node] for node in isolated_nodes)]
    assert to_multiset(grouped) == to_multiset(
        [(node, min(group), len(group)) for group in groups for node in group]
    )
