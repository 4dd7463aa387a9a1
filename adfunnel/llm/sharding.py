"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using only DataFrame functions.

Each shard has many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key's hash.
A shard accepts rows up to its capacity. Overflow rows move clockwise to the next node whose shard has spare capacity.

Rows that map to the same node follow the same probe sequence, so they are numbered in a shared queue. Overflow is
resolved on runs (contiguous ranges of row numbers), whose count depends on the ring size rather than the data size.
Rows are joined to their runs only at the end.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from adfunnel.functions.frames import add_row_number_by_range
from adfunnel.llm.graph import aggregate_for_skew_join
from adfunnel.session import materialize, materialize_with_metric

# Cap the ring size because its tables are sorted in a single task and broadcast.
MAX_NODES = 1 << 20
POSITION_BITS = 62

_QUEUE_KEYS = ("node", "single")
_RUN_SCHEMA = "struct<first: long, rows: long, shard: int, first_slot: long>"


@dataclass(frozen=True)
class HashRingConfig:
    """Hash ring settings: shard count, virtual nodes per shard, and allowed load above the average.

    With zero `slack`, shard row counts differ by at most one. Higher values reduce overflow, so fewer rows move when
    the data or shard count changes. If no shard reaches capacity, adding a shard only moves rows to the new shard.
    """

    shards: int
    nodes_per_shard: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shards, self.nodes_per_shard) < 1
            or self.nodes > MAX_NODES
            or self.slack < 0
        ):
            raise ValueError(
                f"A ring needs 1 to {MAX_NODES} nodes, at least one per shard, and no negative slack."
            )

    @property
    def nodes(self) -> int:
        return self.shards * self.nodes_per_shard

    def position(self, *cols: Column) -> Column:
        """Hash the given columns to a position on the ring."""
        return shiftrightunsigned(xxhash64(lit(self.seed), *cols), 64 - POSITION_BITS)

    def virtual_nodes(self, spark: SparkSession) -> DataFrame:
        """Return each virtual `node` (numbered clockwise from 0) with its `shard`, `replica` index and ring `point`."""
        nodes = spark.range(self.nodes).selectExpr(
            f"int(id div {self.nodes_per_shard}) AS shard",
            f"int(id % {self.nodes_per_shard}) AS replica",
        )
        hashed_nodes = nodes.withColumn(
            "point", self.position(col("shard"), col("replica"))
        )
        return hashed_nodes.withColumn(
            "node", row_number().over(Window.orderBy("point", "shard", "replica")) - 1
        )

    def largest_load(self, row_count: int) -> int:
        """Return the largest shard capacity for a dataset of `row_count` rows."""
        return -(-self._places(row_count) // self.shards)

    def capacity(self, row_count: int) -> Column:
        """Return a column with the capacity of each `shard` for a dataset of `row_count` rows."""
        base_capacity, remainder = divmod(self._places(row_count), self.shards)
        return (col("shard") < remainder).cast("long") + base_capacity

    def _places(self, row_count: int) -> int:
        return row_count + math.ceil(row_count * self.slack)


def assign_shards(
    documents: DataFrame, ring: HashRingConfig, key: str = "text"
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its contiguous zero-based index within that shard.

    Rows with the same `key` form a group. Shards admit groups before singleton rows, so a group is split only when
    groups alone exceed a shard's capacity. Rows within a group are ordered by `doc_id`. The result is deterministic
    regardless of partitioning, except that rows with the same key and ID may swap assignments.

    Null, empty and very long keys are treated like any other. Duplicate rows each get a slot. All columns are
    preserved, except that existing `shard` and `slot` columns are replaced. Empty input returns no rows.
    """
    keyed = documents.select(
        struct("*").alias("document"),
        ring.position(col(key)).alias("position"),
        monotonically_increasing_id().alias("serial"),
    )
    materialized, row_count = materialize_with_metric(keyed, count("*"))
    nodes = materialize(ring.virtual_nodes(documents.sparkSession))
    queued = materialize(
        _assign_ring_nodes(
            materialized.select("position", "document.doc_id", "serial"), nodes, ring
        )
    )
    runs = _allocate_queues(
        queued.groupBy(*_QUEUE_KEYS).agg(count("*").alias("rows")),
        nodes,
        ring,
        row_count,
    )

    numbered = add_row_number_by_range(
        queued, "turn", _QUEUE_KEYS, ["position", "doc_id", "serial"]
    )
    offset = col("turn") - col("first")
    assignments = (
        numbered.join(broadcast(runs), list(_QUEUE_KEYS))
        .filter(offset.between(0, col("rows") - 1))
        .select("serial", "shard", (col("first_slot") + offset).alias("slot"))
    )
    doc_cols = [
        col("document")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ("shard", "slot")
    ]
    return materialized.join(assignments, "serial").select(*doc_cols, "shard", "slot")


def write_shards(
    documents: DataFrame, path: str, ring: HashRingConfig, key: str = "text"
) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot.

    A large shard is written by several tasks, with each file holding a range of its slots.
    """
    sharded = assign_shards(documents, ring, key)
    sharded.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _assign_ring_nodes(
    df: DataFrame, nodes: DataFrame, ring: HashRingConfig
) -> DataFrame:
    """Add the first `node` clockwise from each row, and a `single` flag for rows that are not part of a group.

    The range join is bucketed into equal sectors, roughly one per node, so each row is compared only with the arcs
    in its own sector.
    """

    def to_sector(col_name: str) -> Column:
        return shiftright(col_name, POSITION_BITS - ring.nodes.bit_length())

    arc_ends = nodes.select("node", col("point").alias("high"))
    wraparound = arc_ends.filter(col("node") == 0).withColumn(
        "high", lit(1 << POSITION_BITS)
    )
    arcs = arc_ends.union(wraparound).withColumn(
        "low", lag("high", 1, -1).over(Window.orderBy("high", "node")) + 1
    )
    arcs_by_sector = arcs.withColumn(
        "sector", explode(sequence(to_sector("low"), to_sector("high")))
    )
    groups = aggregate_for_skew_join(
        df, ["position"], count("*").alias("copies")
    ).filter(col("copies") > 1)
    return (
        df.join(groups, "position", "left")
        .withColumn("sector", to_sector("position"))
        .join(broadcast(arcs_by_sector), "sector")
        .filter(col("position").between(col("low"), col("high")))
        .select(*df.columns, "node", isnull("copies").alias("single"))
    )


def _allocate_queues(
    queues: DataFrame, nodes: DataFrame, ring: HashRingConfig, row_count: int
) -> DataFrame:
    """Split queues into runs of length `rows` starting at row number `first`, each with a `shard` and `first_slot`.

    An iteration that leaves rows pending fills at least one shard, and typically about half of those not yet full.
    Iterations process ring-sized tables in a single task without joins, so they leave no shuffles or broadcasts behind.
    """
    null_cols = {"shard": lit(None).cast("int"), "first_slot": lit(None).cast("long")}
    runs = materialize(queues.withColumns({"first": lit(1).cast("long"), **null_cols}))
    pending_count = row_count
    while pending_count:
        candidates = _advance_runs(
            _find_available_nodes(nodes, runs, ring.capacity(row_count)),
            ring.largest_load(row_count),
        )
        runs, pending_count = materialize_with_metric(
            runs.filter(isnotnull("shard"))
            .unionByName(_admit_runs(candidates))
            .coalesce(1),
            count_if(isnull("shard")),
        )
    return runs


def _find_available_nodes(
    nodes: DataFrame, runs: DataFrame, capacity: Column
) -> DataFrame:
    """Return the pending runs and the available nodes, whose shard has spare capacity (`room`) beyond its `load`.

    Only runs have a non-null `first`. `stops` is the number of available nodes. `stop` is a node's index among them,
    or for a run, the index of the first available node at or after its own.
    """
    combined = (
        nodes.drop("point").unionByName(runs, allowMissingColumns=True).coalesce(1)
    )
    with_load = combined.withColumn(
        "load", F.sum(coalesce("rows", lit(0))).over(Window.partitionBy("shard"))
    )
    ring_window = Window.orderBy("node")
    available_count = count_if("is_stop")
    index_cols = {
        "replica": F.max("replica").over(Window.partitionBy("node")),
        "stop": available_count.over(
            ring_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "stops": available_count.over(
            ring_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
    }
    return (
        with_load.withColumn("room", capacity - col("load"))
        .withColumn("is_stop", isnull("first") & (col("room") > 0))
        .withColumns(index_cols)
        .filter(col("is_stop") | isnull("shard"))
    )


def _advance_runs(nodes_and_runs: DataFrame, max_load: int) -> DataFrame:
    """Move each run to the next available node, spreading oversized runs over successive nodes in `max_load` chunks."""
    run_length = coalesce("rows", lit(1))
    chunk_offset = col("passed")
    chunks = posexplode(sequence(lit(0), run_length - 1, lit(max_load))).alias(
        "piece", "passed"
    )
    chunk_cols = {
        "stop": (col("stop") + col("piece")) % col("stops"),
        "first": col("first") + chunk_offset,
        "rows": least(run_length - chunk_offset, lit(max_load)),
    }
    is_node = col("is_stop")
    node_window = Window.partitionBy("stop")
    target_cols = {
        name: F.max(when(is_node, col(name))).over(node_window)
        for name in ("shard", "load", "room")
    }
    return (
        nodes_and_runs.select("*", chunks)
        .withColumns(chunk_cols)
        .withColumns(target_cols)
        .filter(~is_node)
    )


def _admit_runs(candidates: DataFrame) -> DataFrame:
    """Split each candidate run into the part that fits its shard and the overflow that stays pending.

    Admission order is independent of the other shards, so a shard rejects mostly the same rows on any ring.
    """
    run_length = col("rows")
    run_start = col("first")
    admission_window = Window.partitionBy("shard").orderBy(
        "single", "replica", "node", "first"
    )
    admitted_count = greatest(lit(0), least(run_length, col("room") - col("ahead")))
    split_runs = array(
        struct(run_start, admitted_count, "shard", col("load") + col("ahead")).cast(
            _RUN_SCHEMA
        ),
        struct(
            run_start + admitted_count,
            run_length - admitted_count,
            lit(None),
            lit(None),
        ).cast(_RUN_SCHEMA),
    )
    with_offsets = candidates.withColumn(
        "ahead", F.sum(run_length).over(admission_window) - run_length
    )
    return with_offsets.select(*_QUEUE_KEYS, inline(split_runs)).filter(run_length > 0)
