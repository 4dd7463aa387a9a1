import random
from datetime import date

import pytest
from pyspark.sql.functions import asc, col, count, count_if, desc, spark_partition_id

from adfunnel.functions.dates import DateRange, utc_date
from adfunnel.functions.frames import (
    JoinKeyBloomFilter,
    join_null_safe,
    join_aggregated_facts,
    add_row_number,
    repeat_rows,
    create_literal_table,
)
from adfunnel.functions.scalars import contains_ignoring_case, decimal_integer
from tests.support import utc_timestamp, collect_as_dict, collect_sorted_rows


def evaluate_expression(spark, values, expression, data_type="string") -> dict:
    df = create_literal_table(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return collect_as_dict(
        df.withColumn("result", expression(col("value"))), "value", "result"
    )


def test_decimal_integer_parses_only_plain_decimal_strings(spark):
    valid = {
        "1010": 1010,
        "  +01010 ": 1010,
        "-7": -7,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = [
        "",
        " ",
        "+",
        "1 0",
        "1.0",
        "1e3",
        "0x3F2",
        "1010\n",
        "\t1010",
        "٣",
        str(2**63),
        "9" * 30,
        None,
    ]
    assert evaluate_expression(
        spark, [*valid, *invalid], decimal_integer
    ) == valid | dict.fromkeys(invalid)


def test_substring_match_is_literal_and_ignores_only_ascii_case(spark):
    expected = {"x_A.É%": True, "a.É%": True, "a.é%": False, "abÉ%": False, None: False}
    assert (
        evaluate_expression(
            spark, expected, lambda text: contains_ignoring_case(text, "A.É%")
        )
        == expected
    )


def test_utc_date_ignores_session_time_zone(spark):
    days = [date(1969, 12, 31), date(2026, 1, 1)]
    timestamps_df = create_literal_table(
        spark,
        [(utc_timestamp(day, hours),) for day in days for hours in (0, 23.9999)],
        "t timestamp",
    )
    assert collect_sorted_rows(timestamps_df.select(utc_date("t"))) == [
        (day,) for day in days for _ in range(2)
    ]


def test_date_range_bounds_are_inclusive():
    assert DateRange.rolling(date(2026, 8, 22), 30) == DateRange(
        date(2026, 7, 23), date(2026, 8, 22)
    )
    assert DateRange.week(date(2026, 8, 16)).days == 7
    assert DateRange.month("2028-02").days == 29
    assert DateRange.month_to_date(date(2026, 8, 1)).days == 1
    assert DateRange(date(2026, 8, 5), date(2026, 8, 1)).days == 0


def test_null_safe_full_join_matches_nulls_and_keeps_one_key_column(spark):
    left = create_literal_table(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = create_literal_table(spark, [(None, 3), ("b", 4)], "key string, y int")
    assert collect_sorted_rows(join_null_safe(left, right, ["key"], "full")) == [
        ("a", 2, None),
        ("b", None, 4),
        (None, 1, 3),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, many_partitions, how
):
    keys = (
        ["hot"] * 500
        + [None] * 100
        + ["hot but unknown"] * 100
        + ["cold", "cold", "unknown"]
    )
    skewed_df = create_literal_table(spark, enumerate(keys), "serial int, key string")
    facts_df = create_literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("spare", 5)],
        "key string, value int",
    )
    salted_df = join_aggregated_facts(
        skewed_df, facts_df, ["key"], [count("*")], ["value"], how, single_task_rows=20
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(facts_df.groupBy("key", "value").count(), "key", how)
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    salted_df.select("key", spark_partition_id()).filter("key = 'hot'")
                )
            )
        )
        > 4
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = JoinKeyBloomFilter(
        spark.range(0, 200_000, 10), ["id"]
    ).possible_partners(spark.range(200_000))
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") % 10 == 0), count_if(col("id") % 10 != 0)
    ).first()
    assert true_positives == 20_000 and false_positives < 300


@pytest.mark.parametrize(
    ("max_blocks", "hashes", "rate"),
    [(1 << 20, 6, 0.01), (1_048, 3, 0.11)],
    ids=["sized for its keys", "as full as with 100 million keys"],
)
def test_sized_bloom_filter_stays_within_expected_false_positive_rate(
    spark, max_blocks, hashes, rate
):
    bloom_filter = JoinKeyBloomFilter(
        spark.range(100_000), ["id"], key_count=100_000, max_blocks=max_blocks
    )
    candidates_df = bloom_filter.possible_partners(spark.range(1_100_000))
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 100_000), count_if(col("id") >= 100_000)
    ).first()
    assert (true_positives, bloom_filter.hashes) == (
        100_000,
        hashes,
    ) and false_positives < rate * 1_000_000


def test_repeat_rows_distributes_high_fanout_row_across_partitions(
    spark, many_partitions
):
    df = create_literal_table(
        spark, [("hot", 205), ("even", 20), ("once", 1)], "key string, times bigint"
    )
    copies = collect_sorted_rows(
        repeat_rows(df, col("times"), single_task_rows=10).select(
            "key", spark_partition_id()
        )
    )
    assert [key for key, _ in copies] == ["even"] * 20 + ["hot"] * 205 + ["once"]
    assert len({partition_id for key, partition_id in copies if key == "hot"}) > 4


@pytest.mark.parametrize(
    "single_task_rows", [0, 10_000], ids=["in ranges", "in one window"]
)
def test_row_numbers_follow_sort_order_within_each_group(
    spark, many_partitions, single_task_rows
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.randrange(5), serial)
        for serial in range(2_000)
    ]
    df = create_literal_table(spark, rows, "team string, score int, serial int")
    result = add_row_number(
        df, "place", ["team"], [desc("score"), asc("serial")], single_task_rows
    )
    expected = {
        row[2]: row_number
        for team in ("hot", "cold", None)
        for row_number, row in enumerate(
            sorted((r for r in rows if r[0] == team), key=lambda r: -r[1]), start=1
        )
    }
    assert collect_as_dict(result, "serial", "place") == expected
