"""Scalability tests that keep the runtime and memory of counting linear in the number of visits."""

import re

from adfunnel.functions.dates import DateRange
from adfunnel.operators import reach
from adfunnel.operators.periods import Timeframe
from adfunnel.plans.datasets import read_reported_touches
from adfunnel.session import materialize
from tests.support import DAY, collect_sorted_rows, create_sources, visit


def inspect_count_query(spark, monkeypatch, callback):
    """Run a count over two clients, passing the DataFrame to `callback` just before it is materialized."""

    def materialize_spy(df):
        callback(df)
        return materialize(df)

    monkeypatch.setattr(reach, "materialize", materialize_spy)
    daily_grain = reach.Grain(Timeframe(DateRange.week(DAY), "date"))
    touches = read_reported_touches(
        create_sources(spark, visits=[visit("a"), visit("a"), visit("b")])
    )
    assert collect_sorted_rows(
        reach.count_grains(touches, [daily_grain])[daily_grain], "date", "users"
    ) == [(DAY, 2)]


def test_final_aggregation_shuffles_on_group_keys_not_client_masks(
    spark, monkeypatch, capsys
):
    inspect_count_query(spark, monkeypatch, lambda df: df.explain())
    downstream_plan = capsys.readouterr().out.partition("MapInArrow")[0]
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", downstream_plan)
    assert shuffle_keys and all(
        "period_start" in key and "users" not in key for key in shuffle_keys
    )


def test_touches_are_packed_before_first_shuffle(spark, monkeypatch, capsys):
    inspect_count_query(spark, monkeypatch, lambda df: df.explain())
    plan = capsys.readouterr().out
    *_, first_shuffle_input = re.findall(r"- Exchange .*\n(.*)", plan)
    assert "MapInArrow pack_partition" in first_shuffle_input


def test_counting_uses_small_input_splits_unless_session_sets_split_size(
    spark, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []

    def record_split_size(_=None):
        split_sizes.append(spark.conf.get(conf_key, None))

    inspect_count_query(spark, monkeypatch, record_split_size)
    record_split_size()
    spark.conf.set(conf_key, "4m")
    try:
        inspect_count_query(spark, monkeypatch, record_split_size)
        record_split_size()
    finally:
        spark.conf.unset(conf_key)
    assert split_sizes == ["32m", None, "4m", "4m"]
