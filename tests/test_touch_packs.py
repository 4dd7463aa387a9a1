"""Tests for packing touches into fewer rows and repartitioning without changing counts. All IDs and labels are synthetic."""

from collections import Counter

import pytest

from adfunnel.functions.frames import create_literal_table
from adfunnel.operators.touch_packs import PACK_ROWS, pack_and_repartition, unpacked

SCHEMA = "label binary, client_id string, code int, mask bigint, leads bigint, task int"


@pytest.fixture(params=["false", "true"])
def either_offset_width(spark, request):
    spark.conf.set("spark.sql.execution.arrow.useLargeVarTypes", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.useLargeVarTypes")


def test_touches_are_routed_unchanged_to_their_assigned_partition(
    spark, either_offset_width
):
    labels = [b"", b"a\xff\xfe", "Hà Nội".encode()]
    client_ids = [None, "", "c", "\0", "Đà Nẵng", "x" * 700, "c "]
    touches = [
        (
            labels[n % 3],
            client_ids[n % 7],
            n % 50,
            2**63 - 1 - n,
            (n % 5 - 2) * 2**40,
            n % 4,
        )
        for n in range(3000)
    ]
    packed_df = pack_and_repartition(
        create_literal_table(spark, touches, SCHEMA).coalesce(2), tasks=5
    )
    batch = (
        packed_df.selectExpr("*", "spark_partition_id() AS partition")
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    actual_counts = Counter(
        (*touch.values(), partition_id)
        for row_index, partition_id in enumerate(batch["partition"].to_pylist())
        for touch in unpacked(batch.slice(row_index, 1)).to_pylist()
    )
    assert actual_counts == Counter(touches)


def test_pack_count_and_size_are_bounded_for_large_input_partition(spark):
    columns = (
        "binary('x') AS label",
        "string(id) AS client_id",
        "1 AS code",
        "1L AS mask",
        "0L AS leads",
    )
    touches_df = spark.range(0, 55_000, 1, 1).selectExpr(
        *columns, "int(id % 3) AS task"
    )
    packed_df = pack_and_repartition(touches_df, tasks=3, gathered_rows=20_000)
    pack_sizes = [sum(pack.label_rows) for pack in packed_df.collect()]
    assert (
        sum(pack_sizes) == 55_000
        and max(pack_sizes) == PACK_ROWS
        and len(pack_sizes) < 500
    )
    assert pack_and_repartition(touches_df.filter("client_id = ''"), tasks=3).isEmpty()


def test_adjacent_touches_are_merged_only_when_counts_are_unaffected(spark):
    mergeable_rows = [
        (b"x", "a", 0b001, 1, 3),
        (b"x", "a", 0b010, 1, 0),
        (b"x", "a", 0b001, 1, 0),
    ]
    unmergeable_rows = [
        (b"x", "a", 0b001, 1, 3),
        (b"x", "a", 0b101, 1, 0),
        (b"x", "a", 0b101, 2, 0),
        (b"y", "a", 0b101, 2, 0),
        (b"y", "", 0b101, 2, 0),
        (b"y", None, 0b101, 2, 0),
    ]
    touches_df = create_literal_table(
        spark, [(*touch, 0) for touch in mergeable_rows + unmergeable_rows], SCHEMA
    ).coalesce(1)
    (batch,) = (
        pack_and_repartition(touches_df, tasks=1, flag_bits=2).toArrow().to_batches()
    )
    actual_counts = Counter(
        tuple(touch.values()) for touch in unpacked(batch).to_pylist()
    )
    assert actual_counts == Counter([(b"x", "a", 0b011, 1, 3), *unmergeable_rows])
