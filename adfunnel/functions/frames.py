"""Generic DataFrame helpers: literal tables, unions, joins and row numbering."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adfunnel.session import materialize, materialize_with_metric

# Maximum number of rows from one group or key to process in a single task.
MAX_SINGLE_TASK_ROWS = 1_000_000
# Target average rows per task for operations that keep in-memory state for nearly every row.
ROWS_PER_TASK = 500_000
# Maximum row count for broadcasting a lookup table.
MAX_BROADCAST_ROWS = 100_000
# Bloom filter sizing: 64-bit words per block, and target bits per key.
BLOCK_WORDS, BITS_PER_KEY = 8, 16
# Bloom filter block counts: the default when the key count is unknown, and the maximum (a broadcast of about 130 MB).
DEFAULT_BLOCKS, MAX_BLOCKS = 1 << 16, 1 << 20


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows. Using Arrow provides size statistics and avoids Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_cross_product_table(
    spark: SparkSession, schema: str, *column_values: Iterable
) -> DataFrame:
    """Create the Cartesian product of short lists, such as dates and verticals, as the spine of a gap-free report."""
    return create_literal_table(spark, product(*column_values), schema)


def explode_values(values: Iterable) -> Column:
    """Explode a short list of literals, producing one row per value."""
    return explode(lit(list(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, **dfs: DataFrame) -> DataFrame:
    """Like `union_all`, but prepend a column named `label` that contains each DataFrame's keyword name."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most `max_rows` rows; otherwise let Spark choose the join strategy.

    Without statistics, Spark only learns a table's size after it has shuffled the large side of the join.
    """
    return broadcast(lookup_df) if lookup_df.offset(max_rows).isEmpty() else lookup_df


def materialize_lookup(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Like `broadcast_if_small`, but materialize and count an expensive table in a single pass."""
    materialized_df, row_count = materialize_with_metric(lookup_df, count("*"))
    return broadcast(materialized_df) if row_count <= max_rows else materialized_df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping one copy of each join key column."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left_df.join(right_df.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


class JoinKeyBloomFilter:
    """A broadcast Bloom filter over a table's join keys, used to prefilter the other side before it is shuffled.

    There are no false negatives. Given an upper bound in `key_count`, the filter is sized for a false positive rate
    below 1%. Its size is capped at 33 million keys, and the rate rises to about 9% at 100 million.
    Each block also tracks the table's row count, which is used to detect hot keys.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        single_task_rows: int = MAX_SINGLE_TASK_ROWS,
        key_count: int | None = None,
        max_blocks: int = MAX_BLOCKS,
    ):
        self.blocks = DEFAULT_BLOCKS
        self.hashes = 1
        block_bits = 64 * BLOCK_WORDS
        if key_count is not None:
            self.blocks = min(max_blocks, key_count * BITS_PER_KEY // block_bits + 1)
            self.hashes = min(
                6, math.ceil(self.blocks * block_bits / (key_count + 1) / 2)
            )

        # Store all of a key's bits in one word so that a lookup needs only a single probe.
        key_hash = xxhash64(*keys)
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(self.hashes)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        self._address = {
            "_block": pmod(shiftright(key_hash, 39), lit(self.blocks)),
            "_word": pmod(shiftright(key_hash, 36), lit(BLOCK_WORDS)).cast("int"),
            "_mask": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
        }
        words = array(
            *(
                expr(f"bit_or(if(_word = {word}, _mask, 0))")
                for word in range(BLOCK_WORDS)
            )
        )
        agg_exprs = words.alias("_bits"), ceil(count("*") / single_task_rows).alias(
            "_pieces"
        )
        self._blocks = broadcast(
            df.withColumns(self._address).groupBy("_block").agg(*agg_exprs)
        )

    def possible_partners(self, df: DataFrame) -> DataFrame:
        """Return the rows whose join keys may be in the filter."""
        return self.with_pieces(df).drop("_pieces")

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Like `possible_partners`, but add `_pieces`: the salt bucket count for the table's rows with that key."""
        with_blocks_df = df.withColumns(self._address).join(self._blocks, "_block")
        return with_blocks_df.where("_bits[_word] & _mask = _mask").drop(
            *self._address, "_bits"
        )


def join_aggregated_facts(
    df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    group_by: Sequence[str] = (),
    how: str = "inner",
    single_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Aggregate the much larger `facts_df` by `keys` and `group_by`, then inner or left join `df` to the result.

    A Bloom filter drops unmatched facts before the shuffle, and hot keys in `df` are salted.
    Spark's built-in skew join handling cannot split those keys because the other side of the join is an aggregate.
    """
    df, row_count = materialize_with_metric(df, count("*"))
    bloom_filter = JoinKeyBloomFilter(df, keys, single_task_rows, key_count=row_count)
    aggregated_df = (
        bloom_filter.with_pieces(facts_df)
        .groupBy(*keys, *group_by, "_pieces")
        .agg(*agg_exprs)
    )
    replicated_df = aggregated_df.withColumn(
        "_salt", explode(sequence(lit(0), col("_pieces") - 1))
    )
    salted_df = bloom_filter.with_pieces(df).withColumn(
        "_salt", pmod(xxhash64(*df.columns), "_pieces")
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def repeat_rows(
    df: DataFrame, times: Column, single_task_rows: int = MAX_SINGLE_TASK_ROWS
) -> DataFrame:
    """Repeat each row `times` times, which must be at least 1. Large repeat counts are split across tasks."""
    chunk_starts = explode(sequence(lit(1), times, lit(single_task_rows)))
    chunks_df = df.select("*", chunk_starts.alias("_first")).repartition(
        *df.columns, "_first"
    )
    chunk_size = least(times - col("_first") + 1, lit(single_task_rows)).cast("int")
    return chunks_df.withColumn(
        "_copy", explode(array_repeat(lit(True), chunk_size))
    ).select(*df.columns)


def estimate_num_partitions(
    spark: SparkSession, row_count: float, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that uses every core and averages at most `rows_per_task` rows per partition."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def range_partition_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows across all cores for a write that is partitioned by the first key.

    A small output partition stays in one task and produces one file, while a large one is split by the other keys.
    """
    return df.repartitionByRange(df.sparkSession.sparkContext.defaultParallelism, *keys)


def add_row_number(
    df: DataFrame,
    output_column: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    single_task_rows: int = MAX_SINGLE_TASK_ROWS,
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by `order_by`, which must have no ties.

    A window function sorts an entire group in one task, so it is only used when the input is known to be small.
    If `df` is already materialized and counted, pass an upper bound on its row count as `at_most`.
    """
    if at_most is None:
        df, at_most = materialize_with_metric(df, count("*"))
    if at_most <= single_task_rows:
        return df.withColumn(
            output_column,
            F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
        )
    return add_row_number_by_range(
        df, output_column, partition_by, order_by
    ).withColumn(output_column, col(output_column).cast("int"))


def add_row_number_by_range(
    df: DataFrame,
    output_column: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Like `add_row_number`, but produce bigint row numbers and support groups of any size.

    Each sorted range partition is offset by the group's row count in the preceding partitions.
    """
    sorted_df = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    range_stats_df = indexed_df.groupBy(*partition_by, "_range").agg(
        count("*").alias("size"), F.min("_serial").alias("start")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy("_range")
    ) - col("size")
    offsets_df = range_stats_df.select(
        *partition_by, "_range", (preceding_count + 1 - col("start")).alias("_shift")
    )
    row_number = col("_serial") + col("_shift")
    return join_null_safe(indexed_df, offsets_df, [*partition_by, "_range"]).select(
        *df.columns, row_number.alias(output_column)
    )
