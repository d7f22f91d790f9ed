from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from riskweave.llm import sharding
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, sort_rows

SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"hot": 1500, "news": 700, "books": 301, None: 90, "rare": 7}
ROWS = [
    (doc_id, "text", source)
    for source, size in SOURCE_SIZES.items()
    for doc_id in range(size)
]


def collect_shard_assignments(df):
    return sort_rows(df.select("source", "doc_id", "shard", "slot").collect())


def assert_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(shard for *_, shard, _ in rows)
    assert set(shard_sizes) <= set(range(n_shards))
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    assert sorted(row[-2:] for row in rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]


def test_each_shard_and_its_first_half_are_stratified_by_source(spark):
    rows = collect_shard_assignments(
        sharding.assign_shards(create_documents_df(spark, ROWS, SCHEMA), 7)
    )
    assert_balanced_and_contiguous(rows, 7)
    for shard in range(7):
        sources = [
            row[0] for row in sorted(rows, key=lambda row: row[3]) if row[2] == shard
        ]
        for prefix in (sources, sources[: len(sources) // 2]):
            assert all(
                abs(prefix.count(source) - len(prefix) * size / len(ROWS)) < 2.5
                for source, size in SOURCE_SIZES.items()
            )


def test_assignments_depend_on_seed_not_input_order_or_partitioning(spark):
    baseline = collect_shard_assignments(
        sharding.assign_shards(create_documents_df(spark, ROWS, SCHEMA), 4)
    )
    assert (
        collect_shard_assignments(
            sharding.assign_shards(
                create_documents_df(spark, ROWS[::-1], SCHEMA, partitions=11), 4
            )
        )
        == baseline
    )
    assert (
        collect_shard_assignments(
            sharding.assign_shards(create_documents_df(spark, ROWS, SCHEMA), 4, seed=1)
        )
        != baseline
    )


def test_single_row_sources_are_distributed_across_all_shards(spark):
    rows = [
        (doc_id, "text", "big" if doc_id % 2 else f"site {doc_id}")
        for doc_id in range(2000)
    ]
    assignments = collect_shard_assignments(
        sharding.assign_shards(create_documents_df(spark, rows, SCHEMA), 4)
    )
    assert (
        min(
            Counter(shard for source, _, shard, _ in assignments if source != "big")[n]
            for n in range(4)
        )
        > 200
    )


@pytest.mark.parametrize("n_shards", [1, 5, 40])
def test_edge_case_rows_are_assigned_unique_slots(spark, n_shards):
    docs_df = create_documents_df(
        spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    docs_df = docs_df.withColumns(
        {"shard": lit("theirs"), "tags": create_map(lit(1), lit(2))}
    )
    sharded_df = sharding.assign_shards(docs_df, n_shards)
    assert sharded_df.columns[-4:] == ["shard_1", "tags", "shard", "slot"]
    assert sort_rows(sharded_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert_balanced_and_contiguous(collect_shard_assignments(sharded_df), n_shards)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs_df = create_documents_df(spark, ROWS, SCHEMA)
    assert collect_shard_assignments(
        sharding.write_shards(docs_df, f"{tmp_path}/shards", 3)
    ) == collect_shard_assignments(sharding.assign_shards(docs_df, 3))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_input_returns_no_rows(spark):
    assert (
        sharding.assign_shards(create_documents_df(spark, [], SCHEMA), 4).collect()
        == []
    )
