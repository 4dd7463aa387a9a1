"""Test shard assignment against a sequential traversal of the hash ring. All texts are synthetic."""

from bisect import bisect_left
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyarrow import parquet
from pyspark.sql.functions import col

from adfunnel.functions.frames import create_literal_table
from adfunnel.llm.sharding import (
    HashRingConfig,
    _allocate_queues,
    assign_shards,
    write_shards,
)
from adfunnel.session import materialize
from tests.llm.support import run_named_actions, create_texts_df

TEXTS = [f"text {n}" for n in range(3_000)] + [f"copy {n % 50}" for n in range(203)]
SKEWED_TEXTS = TEXTS[:1_000] + ["hot"] * 500
RINGS = {
    "tight": HashRingConfig(8),
    "tight, grown": HashRingConfig(9),
    "slack": HashRingConfig(8, nodes_per_shard=4, slack=0.1),
    "roomy": HashRingConfig(8, slack=1),
    "roomy, grown": HashRingConfig(9, slack=1),
    "one node": HashRingConfig(1, nodes_per_shard=1),
}
EDGE_CASE_SCHEMA = "doc_id long, text string, shard string, position int, `a.b` int, serial map<int, int>"
EDGE_CASE_ROWS = [
    (None, None, "old", 1, 2, None),
    (1, "", None, None, None, None),
    (2, "x" * 3_000_000, "old", 1, 2, None),
]
EDGE_CASE_ROWS += [(3, "again", "old", 1, 2, {1: 2})] * 4


@pytest.fixture(scope="module")
def placed(spark):
    def collect_assignments(documents_df, ring):
        return (
            assign_shards(documents_df, ring)
            .withColumn("point", ring.position(col("text")))
            .collect()
        )

    actions = {
        name: partial(collect_assignments, create_texts_df(spark, TEXTS), ring)
        for name, ring in RINGS.items()
    }
    actions |= {
        "reshuffled": partial(
            collect_assignments,
            create_texts_df(spark, TEXTS).repartition(3),
            RINGS["tight"],
        ),
        "hot": partial(
            collect_assignments,
            create_texts_df(spark, SKEWED_TEXTS),
            HashRingConfig(12),
        ),
        "odd": partial(
            collect_assignments,
            create_literal_table(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA),
            HashRingConfig(10),
        ),
        "empty": partial(
            collect_assignments, create_texts_df(spark, []), HashRingConfig(3)
        ),
    }
    return run_named_actions(spark, actions)


def count_rows_per_shard(rows) -> Counter:
    return Counter(row.shard for row in rows)


def get_moved_row_shards(before, after) -> list[int]:
    previous_shards = {row.doc_id: row.shard for row in before}
    return [row.shard for row in after if previous_shards[row.doc_id] != row.shard]


@pytest.mark.parametrize("case", [*RINGS, "hot"])
def test_assignment_skips_only_full_shards_and_respects_capacity(spark, placed, case):
    ring = RINGS.get(case, HashRingConfig(12))
    rows = placed[case]
    nodes = sorted(
        ring.virtual_nodes(spark)
        .select("point", "shard", ring.capacity(len(rows)))
        .collect()
    )
    shard_sizes = count_rows_per_shard(rows)
    assert sorted(row.text for row in rows) == sorted(
        SKEWED_TEXTS if case == "hot" else TEXTS
    )
    assert all(shard_sizes[shard] <= capacity for _, shard, capacity in nodes)
    for row in rows:
        node_index = bisect_left(nodes, (row.point,))
        while (node := nodes[node_index % len(nodes)]).shard != row.shard:
            assert shard_sizes[node.shard] == node[2]
            node_index += 1
    contiguous_slots = [
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(contiguous_slots)


def test_shard_sizes_differ_by_at_most_one_without_slack_even_with_skew(placed):
    assert (
        sorted(count_rows_per_shard(placed["tight"]).values()) == [400] * 5 + [401] * 3
    )
    assert list(count_rows_per_shard(placed["hot"]).values()) == [125] * 12


def test_duplicate_texts_are_assigned_to_same_shard(placed):
    shards_by_text = defaultdict(set)
    for row in placed["tight"]:
        shards_by_text[row.text].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}


def test_adding_a_shard_reassigns_few_rows(placed):
    assert set(get_moved_row_shards(placed["roomy"], placed["roomy, grown"])) == {8}
    assert (
        len(get_moved_row_shards(placed["tight"], placed["tight, grown"]))
        < 1.5 * len(TEXTS) / 9
    )


def test_assignment_is_independent_of_input_partitioning(placed):
    assert sorted(placed["reshuffled"]) == sorted(placed["tight"])


def test_edge_case_rows_preserve_columns_and_each_get_a_slot(placed):
    rows = placed["odd"]
    assert rows[0].__fields__ == [
        "doc_id",
        "text",
        "position",
        "a.b",
        "serial",
        "shard",
        "slot",
        "point",
    ]
    assert sorted((row[:5] for row in rows), key=str) == sorted(
        ((*row[:2], *row[3:]) for row in EDGE_CASE_ROWS), key=str
    )
    assert (
        list(count_rows_per_shard(rows).values()) == [1] * 7 and placed["empty"] == []
    )


def test_shards_are_written_in_slot_order_without_python_workers(spark, tmp_path):
    documents_df = create_texts_df(spark, TEXTS[:90])
    write_shards(documents_df, str(tmp_path / "out"), HashRingConfig(3))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ] == list(range(30))
    plan = (
        assign_shards(documents_df, HashRingConfig(1))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )


def test_overflow_allocation_avoids_shuffles_with_many_shuffle_partitions(
    spark, many_partitions
):
    ring = HashRingConfig(6, nodes_per_shard=4)
    sc = spark.sparkContext
    nodes_df = materialize(ring.virtual_nodes(spark))
    queues_df = create_literal_table(
        spark, [(0, False, 50), (7, True, 10)], "node int, single boolean, rows long"
    ).coalesce(1)
    sc.setLocalProperty("spark.jobGroup.id", "settling")
    try:
        allocations_df = _allocate_queues(queues_df, nodes_df, ring, 60)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(allocations_df.groupBy("shard").sum("rows").collect()) == [
        (shard, 10) for shard in range(6)
    ]
    tracker = sc.statusTracker()
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("settling")
    } == {1}


def test_ring_config_rejects_too_many_nodes():
    with pytest.raises(ValueError, match="nodes"):
        HashRingConfig(100_000)
