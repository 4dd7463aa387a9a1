"""Mix sources to target weights along a time-varying curriculum, using only DataFrame functions.

Each source gets a target word count and a weight schedule over the course of training. The schedule's integral is the
source's cumulative word demand. Its documents are concatenated in a seeded random order, repeated for each epoch,
and a document's training position is the point at which the cumulative demand reaches its word offset.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from adfunnel.functions.frames import add_row_number
from adfunnel.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Number of sort key ranges each source is split into, per shuffle partition. Does not affect results.
SLICES_PER_PARTITION = 4
# Captures the ID of the task that wrote a part file and the file's index within that task.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."


def natural_to_target(source: Column, natural_size: Column, target: Column) -> Column:
    """Return the default schedule: a linear ramp from the source's natural share that averages to its target."""
    initial_weight = least(natural_size, 2 * target)
    return array(initial_weight, 2 * target - initial_weight)


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights, word budget and curriculum schedule for mixing sources.

    `weights` are assigned round-robin to the sources, sorted by code point with null last. The total budget is
    `budget` times the corpus word count and is split by weight. Each source is capped at `max_epochs` times its own
    word count, and the excess is redistributed to the others by weight.

    `schedule` takes a source's name, its word count without reweighting and its target. It returns an array of two
    or more non-negative relative weights at evenly spaced points in training, which are linearly interpolated.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    schedule: Callable[[Column, Column, Column], Column] = natural_to_target
    seed: int = 0

    def __post_init__(self):
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "A mix needs positive weights, a budget that isn't negative and at least one epoch."
            )


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return each input row as a `document` struct with its `size`, `source_size`, `target` and `positions`.

    `positions` holds one training position from 0 to 1 for each time the document is sampled. A source's sampled word
    count is within half a document of its target. Results are deterministic and independent of partitioning.

    Only `doc_id`, `source` and `text` affect the plan; other columns of any name pass through inside `document`. Null
    is treated as a regular source. A null or blank text has size 0 and is never sampled. Duplicate rows and rows with
    null IDs count as separate documents, and empty input gives an empty plan. Positions may tie across sources.
    """
    num_slices = SLICES_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_key = xxhash64(lit(config.seed), "doc_id", "text")
    # Pass input columns through under aliases rather than in a struct, so that Spark can still prune unused ones.
    alias_to_name = {
        f"column_{index}": name for index, name in enumerate(documents.columns)
    }
    sized_df = documents.select(
        *(
            col(f"`{name.replace('`', '``')}`").alias(alias)
            for alias, name in alias_to_name.items()
        ),
        # A non-null join key avoids null-safe joins and sorts the null source last.
        coalesce(concat(lit("+"), "source"), lit("-")).alias("source_key"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - num_slices.bit_length()).alias("slice"),
    )

    # Compute the running sum in two stages, so that no task processes more than a few slices of a source.
    slice_totals = materialize(
        sized_df.groupBy("source_key", "slice").agg(F.sum("size").alias("size"))
    )
    slice_start = _exclusive_running_sum("size", ["source_key"], "slice").alias(
        "slice_start"
    )
    slice_offsets = slice_totals.select("source_key", "slice", slice_start).join(
        _compute_source_targets(slice_totals, config), "source_key"
    )
    start_offset = col("slice_start") + _exclusive_running_sum(
        "size", ["source_key", "slice"], "order"
    )
    offsets_df = sized_df.join(slice_offsets, ["source_key", "slice"]).withColumn(
        "middle", start_offset + col("size") / 2
    )

    epoch_offsets = array(
        *(
            col("middle") + epoch * col("source_size")
            for epoch in range(config.max_epochs)
        )
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (col("size") > 0) & (offset <= col("target"))
    )
    positions = transform(
        sampled_offsets, lambda offset: _inverse_cdf(offset / col("target"))
    )
    document = struct(
        *(col(alias).alias(name) for alias, name in alias_to_name.items())
    )
    return offsets_df.select(
        document.alias("document"),
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def build_training_order(
    documents: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus with the input's columns, one row per `plan_mix` sample, globally sorted by position.

    Ties are broken by `doc_id`. Use `get_write_order` to recover the order after the rows are written.
    """
    samples_df = plan_mix(documents, config).select(
        "document", explode("positions").alias("position")
    )
    return samples_df.orderBy("position", "document.doc_id").select("document.*")


def get_write_order(df: DataFrame) -> Column:
    """Return an increasing, non-consecutive ID for the order in which Spark wrote the rows to a Parquet directory.

    A scan reads files in any order, so the ID combines the task ID, file index and row index. Rows from other
    sources are numbered in their current order.
    """
    fallback_id = monotonically_increasing_id()
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return fallback_id
    task_id, file_index = (
        regexp_extract(metadata.file_name, _PART_FILE_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return coalesce(
        shiftleft(task_id, 42) + shiftleft(file_index, 32) + metadata.row_index,
        fallback_id,
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _compute_source_targets(slice_totals: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source's size, target, schedule `knots` and cumulative `integrals` at those knots."""
    source_sizes = slice_totals.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    weight = lit([float(weight) for weight in config.weights])[
        (col("turn") - 1) % len(config.weights)
    ]
    sources = materialize(
        add_row_number(source_sizes, "turn", [], [col("source_key")]).withColumns(
            {"weight": weight, "most": col("source_size") * float(config.max_epochs)}
        )
    )
    target = least(
        "most", col("weight") * _solve_words_per_weight(sources, config.budget)
    )
    source_name = when(col("source_key") != "-", substr("source_key", lit(2)))
    knots = config.schedule(
        source_name, col("source_size") * config.budget, target
    ).cast("array<double>")
    schedules = sources.select(
        "source_key", "source_size", target.alias("target"), knots.alias("knots")
    )
    return schedules.withColumn("integrals", _cumulative_integrals(col("knots")))


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Redistribute the excess of capped sources until no more reach their cap. Each iteration collects one scalar."""
    words_per_weight = 0.0
    while True:
        is_capped = col("most") <= col("weight") * words_per_weight
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        next_estimate = sources.agg(
            remaining_words / F.sum(when(~is_capped, col("weight")))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _cumulative_integrals(knots: Column) -> Column:
    """Return the area under the schedule up to each knot, using the trapezoidal rule with unit spacing."""
    return aggregate(
        sequence(lit(1), size(knots) - 1),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, i: array_append(acc, acc[i - 1] + (knots[i - 1] + knots[i]) / 2),
    )


def _inverse_cdf(fraction: Column) -> Column:
    """Return the position at which a source's cumulative demand reaches a positive `fraction` of its target."""
    knots = col("knots")
    integrals = col("integrals")
    area = fraction * element_at(integrals, -1)
    segment = greatest(
        size(F.filter(integrals, lambda integral: integral < area)) - 1, lit(0)
    )
    remainder = area - integrals[segment]
    rate = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    # Solve rate * x + slope * x^2 / 2 = remainder, using the form that stays exact when the slope is 0.
    segment_offset = try_divide(
        2 * remainder,
        rate + sqrt(greatest(rate * rate + 2 * slope * remainder, lit(0.0))),
    )
    return coalesce((segment + segment_offset) / (size(knots) - 1), fraction)
