from collections import Counter

import pytest
import xxhash

from pitwall.llm.sharding import ShardTable, assign_shards, write_shards
from tests.comparison import to_multiset, get_physical_plan, to_tuples
from tests.llm.corpora import documents, make_edge_case_documents

SPARK_HASH_SEED = 42


def expected_slot(doc_id, num_slots):
    if doc_id is None:
        return SPARK_HASH_SEED % num_slots
    return (
        int.from_bytes(
            xxhash.xxh64_digest(str(doc_id).encode(), SPARK_HASH_SEED), signed=True
        )
        % num_slots
    )


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    table = ShardTable(range(100))
    assert set(Counter(table.owners).values()) == {655, 656}
    assert ShardTable(reversed(range(100))).owners == table.owners


@pytest.mark.parametrize(
    "shards", [range(51), [shard for shard in range(50) if shard != 17]]
)
def test_adding_or_removing_one_shard_reassigns_few_slots(shards):
    before = ShardTable(range(50)).owners
    after = ShardTable(shards).owners
    assert sum(old != new for old, new in zip(before, after)) / len(before) < 0.03


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(range(3), 100), (range(3), 2**31 - 1), (range(8), 7), ([], 7)],
)
def test_shard_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable(shards, slots)


def test_assigns_rows_to_shards_by_hash_slot(spark):
    table = ShardTable([3, 5, 8], 101)
    rows = [*((doc_id, "text") for doc_id in range(300)), *make_edge_case_documents()]
    docs = documents(spark, rows)
    sharded_df = assign_shards(docs, table)
    assert sorted(sharded_df.columns) == sorted(docs.columns)
    expected = [
        (
            doc_id,
            text,
            expected_slot(doc_id, 101),
            table.owners[expected_slot(doc_id, 101)],
        )
        for doc_id, text in rows
    ]
    assert to_multiset(
        sharded_df.select("doc_id", "text", "slot", "shard")
    ) == to_multiset(expected)
    assert assign_shards(documents(spark, []), table).isEmpty()


def test_shard_assignment_is_balanced_without_shuffle_or_python_udf(spark, as_if_large):
    sharded_df = assign_shards(spark.range(80_000), ShardTable(range(8)), key="id")
    plan = get_physical_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )
    assert all(
        9_600 < size < 10_400
        for _, size in to_tuples(sharded_df.groupBy("shard").count())
    )


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    table = ShardTable(range(4), 101)
    docs = documents(spark, make_edge_case_documents())
    write_shards(docs, table, str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df.select(*columns)) == to_multiset(
        assign_shards(docs, table).select(*columns)
    )
