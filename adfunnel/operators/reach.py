"""Exact distinct user counts over overlapping groups, such as multiple periods, rollups and sliding windows.

Exploding each touch into every group it belongs to would multiply the shuffle size by the number of groups.
Instead, each group is one bit in a bitmask. Each client is shuffled once, with a mask per funnel step, and only
the pre-aggregated counts fan out to the groups.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import DateRange, month_label, month_start
from adfunnel.functions.frames import (
    ROWS_PER_TASK,
    create_cross_product_table,
    explode_values,
    create_literal_table,
    estimate_num_partitions,
)
from adfunnel.functions.scalars import map_literal_values, total, sum_columns
from adfunnel.operators.client_profiles import count_profiles
from adfunnel.operators.funnel import CELL_KEYS, MEASURES, STEPS
from adfunnel.operators.periods import Timeframe
from adfunnel.session import materialize, narrow_arrow_rows, small_splits

ALL = "all"
# Groups per bigint bitmask. Additional groups use more blocks, and a client has one row per block it appears in.
BLOCK_BITS = 63
# Rows sampled per task to size a `ClientSpread`, and hash buckets per task (enough to balance the partitions).
PROBES_PER_TASK, LOTS_PER_TASK = 500, 64


@dataclass(frozen=True)
class GroupSpec:
    """Maps each group label to the touch keys it includes. The schemas describe the label and key tuples.

    Groups are derived from the calendar and rules, never from the data, so the lookup tables stay bounded in size.
    Overlapping groups should be adjacent in `members` so that they share a block.
    """

    label_schema: str
    key_schema: str
    members: Mapping[tuple, Sequence[tuple]]

    def tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Build two lookup tables: the group `mask` per key and block, and the `block` and `bit` per label."""
        masks, bit_rows = defaultdict(int), []
        for position, (label, keys) in enumerate(self.members.items()):
            block, bit_index = divmod(position, BLOCK_BITS)
            bit_rows.append((*label, block, 1 << bit_index))
            for key in keys:
                masks[(*key, block)] |= 1 << bit_index
        mask_rows = [(*key, mask) for key, mask in masks.items()]
        return (
            create_literal_table(
                spark, mask_rows, f"{self.key_schema}, block int, mask bigint"
            ),
            create_literal_table(
                spark, bit_rows, f"{self.label_schema}, block int, bit bigint"
            ),
        )


@dataclass(frozen=True)
class ClientSpread:
    """Skew-aware partitioning of touches by client into `tasks` partitions. It does not affect the counts.

    Most clients have few touches, so map-side aggregation would save little and hold an entire input split in
    memory. Hot keys (the `busy` clients and the null client id) are salted across partitions to avoid skew.
    """

    tasks: int
    busy: Sequence[str] = ()

    @classmethod
    def sized_for(
        cls, events: DataFrame, task_rows: int = ROWS_PER_TASK
    ) -> "ClientSpread":
        """Sample client ids from visits or touches to detect hot keys and target about `task_rows` rows per task."""
        sample_fraction = min(1.0, PROBES_PER_TASK / task_rows)
        client_counts = (
            events.select("client_id")
            .sample(sample_fraction, seed=0)
            .groupBy("client_id")
            .count()
        )
        hot_key = when(col("count") > sample_fraction * task_rows / 4, col("client_id"))
        sample_size, hot_keys = client_counts.agg(
            total("count"), collect_list(hot_key)
        ).first()
        return cls(
            estimate_num_partitions(
                events.sparkSession, sample_size / sample_fraction, task_rows
            ),
            sorted(hot_keys),
        )

    def is_divided(self) -> Column:
        """Return whether a row's client id is salted across multiple partitions."""
        return isnull("client_id") | col("client_id").isin(list(self.busy))

    def client_marks(self) -> tuple[Column, Column]:
        """Return the `anonymous` flag and the `divided` column, which holds the client id for salted clients only."""
        return isnull("client_id").alias("anonymous"), when(
            self.is_divided(), col("client_id")
        ).alias("divided")

    def deal(self, touches: DataFrame, by: Sequence[str]) -> DataFrame:
        """Repartition by the hash bucket `lot`, which is the same for all touches of an unsalted client."""
        return touches.withColumn(
            "lot", self._place(by, self.tasks * LOTS_PER_TASK)
        ).repartition(self.tasks, "lot")

    def address(self, touches: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add the partition id `task` without shuffling. It is the same for all touches of an unsalted client."""
        return touches.withColumn("task", self._place(by, self.tasks).cast("int"))

    def _place(self, by: Sequence[str], num_buckets: int) -> Column:
        return pmod(
            xxhash64("client_id", when(self.is_divided(), xxhash64("date", *by))),
            num_buckets,
        )


def count_groups(
    touches: DataFrame,
    groups: GroupSpec,
    by: Sequence[str] = (),
    measures: Sequence[str] = MEASURES,
    spread: ClientSpread | None = None,
) -> DataFrame:
    """Compute the funnel per group and `by`, equivalent to running `count_funnel` on each group separately.

    Touches are aggregated into per-client bitmasks, clients with identical masks are collapsed into one profile, and
    each profile counts toward the groups whose bits are set. If `spread` is omitted, sizing it takes an extra scan.
    """
    spread = spread or ClientSpread.sized_for(touches)
    masks, bits = groups.tables(touches.sparkSession)
    mask_exprs = {"users": "bit_or(mask)"}
    mask_exprs |= {
        step: f"bit_or(if({STEPS[step]} > 0, mask, 0))"
        for step in measures
        if step in STEPS
    }

    # Bitmasks can't represent sums, so each touch with leads emits a second row keyed by mask instead of client.
    leads_expr = "lead_count" if "total_leads" in measures else "0L"
    client_masks = (
        spread.deal(touches, by)
        .join(broadcast(masks), masks.columns[:-2])
        .withColumn(
            "is_sum",
            F.expr(f"explode(if({leads_expr} != 0, array(false, true), array(false)))"),
        )
        .withColumns(
            {
                "client_id": F.expr("if(is_sum, NULL, client_id)"),
                "summed": F.expr("if(is_sum, mask, 0)"),
            }
        )
        .groupBy("lot", "block", *by, "client_id", "summed")
        .agg(
            *(F.expr(expr).alias(step) for step, expr in mask_exprs.items()),
            F.expr(f"sum({leads_expr}) AS leads"),
        )
        .withColumn("leads", F.expr("if(summed != 0, leads, 0)"))
    )
    profiles = client_masks.groupBy(
        "block", *by, *mask_exprs, "leads", *spread.client_marks()
    ).agg(count("*").alias("rows"))
    return _aggregate_profiles_by_group(profiles, list(mask_exprs), bits, by, measures)


def _aggregate_profiles_by_group(
    profiles: DataFrame,
    steps: Sequence[str],
    bits: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Aggregate bitmask profiles into a funnel per group, weighting each client or `leads` profile by its `rows`.

    Mask cardinality grows with the number of clients, so each task partially aggregates to one row per group before
    the shuffle. Salted (`divided`) clients keep separate rows and are deduplicated across tasks.
    """
    group_keys = [*bits.columns[:-2], *by]
    partial_aggs = {
        step: f"sum(if({step} & bit != 0 AND NOT anonymous, rows, 0))" for step in steps
    }
    final_aggs = {
        step: f"sum(if(divided IS NULL, {step}, least({step}, 1)))" for step in steps
    }
    partial_aggs["total_leads"], final_aggs["total_leads"] = (
        "sum(leads * rows)",
        "sum(total_leads)",
    )
    return (
        profiles.join(broadcast(bits), "block")
        .filter("users & bit != 0")
        .groupBy(*group_keys, "divided")
        .agg(*(F.expr(partial_aggs[measure]).alias(measure) for measure in measures))
        .groupBy(*group_keys)
        .agg(*(F.expr(final_aggs[measure]).alias(measure) for measure in measures))
    )


@dataclass(frozen=True)
class Grain:
    """An aggregation level for distinct user counts."""

    timeframe: Timeframe
    by_campaign: bool = False


def count_grains(
    touches: DataFrame,
    grains: Sequence[Grain],
    measures: Sequence[str] = MEASURES,
    spread: ClientSpread | None = None,
) -> dict[Grain, DataFrame]:
    """Compute the funnel at multiple grains in a single scan of the touches and materialize the result."""
    periods = sorted(
        (dates.last, dates.first, grain_index)
        for grain_index, grain in enumerate(grains)
        for dates in grain.timeframe.periods()
    )
    members = {
        (grain_index, start): [(day,) for day in DateRange(start, end)]
        for end, start, grain_index in periods
    }
    masks, bits = GroupSpec(
        "grain int, period_start date", "date date", members
    ).tables(touches.sparkSession)
    level_masks = {
        grain.by_campaign: [0] * (len(members) // BLOCK_BITS + 1) for grain in grains
    }
    for position, (grain_index, _) in enumerate(members):
        block, bit_index = divmod(position, BLOCK_BITS)
        level_masks[grains[grain_index].by_campaign][block] |= 1 << bit_index

    touches_in_range = touches.filter(
        DateRange.spanning(grain.timeframe.dates for grain in grains).covers()
    )
    by, spread = [*CELL_KEYS, "campaign"], spread or ClientSpread.sized_for(
        touches_in_range
    )
    step_flags = {"users": lit(True)}
    step_flags |= {
        step: F.expr(f"({STEPS[step]} > 0) IS TRUE")
        for step in measures
        if step in STEPS
    }
    lead_count = F.expr(
        "coalesce(lead_count, 0L)" if "total_leads" in measures else "0L"
    )
    flagged_touches = touches_in_range.withColumns(
        {**step_flags, "leads": lead_count, "is_divided": spread.is_divided()}
    )

    def add_task_and_mask(df: DataFrame) -> DataFrame:
        return spread.address(df, ["label"]).join(broadcast(masks), "date")

    profiles = count_profiles(
        flagged_touches, list(step_flags), level_masks, add_task_and_mask, spread.tasks
    ).select("*", *spread.client_marks())
    with narrow_arrow_rows(touches.sparkSession), small_splits(touches.sparkSession):
        counts = materialize(
            _aggregate_profiles_by_group(profiles, list(step_flags), bits, by, measures)
        )
    return split_by_grain(counts, grains)


def split_by_grain(
    counts: DataFrame, grains: Sequence[Grain]
) -> dict[Grain, DataFrame]:
    """Split counts keyed by `grain` index and `period_start` into one DataFrame per grain, with that grain's columns."""

    def select_grain(grain_index: int, grain: Grain) -> DataFrame:
        df = grain.timeframe.label_periods(
            counts.filter(col("grain") == grain_index).drop("grain")
        )
        return df if grain.by_campaign else df.drop("campaign")

    return {
        grain: select_grain(grain_index, grain)
        for grain_index, grain in enumerate(grains)
    }


def build_funnel_rollup(
    touches: DataFrame,
    as_of: date,
    rules: FunnelRules = FUNNEL_RULES,
    spread: ClientSpread | None = None,
) -> DataFrame:
    """Compute the year-to-date funnel by quarter and year, with deduplicated totals across verticals and channels."""
    quarters = range(1, (as_of.month + 2) // 3 + 1)
    periods = {f"{as_of.year}-Q{quarter}": [quarter] for quarter in quarters} | {
        str(as_of.year): quarters
    }
    verticals = {name: [name] for name in rules.verticals} | {ALL: rules.verticals}
    channels = {name: [name] for name in rules.channels} | {ALL: rules.channels}
    members = {
        (period, vertical, channel): list(
            product(periods[period], verticals[vertical], channels[channel])
        )
        for period, vertical, channel in product(periods, verticals, channels)
    }
    cell_schema = "vertical string, channel string"
    ytd_touches = touches.filter(DateRange.year_to_date(as_of).covers()).withColumn(
        "quarter", F.quarter("date")
    )
    return count_groups(
        ytd_touches,
        GroupSpec(
            f"period string, {cell_schema}", f"quarter int, {cell_schema}", members
        ),
        spread=spread,
    )


def _count_windows(
    touches: DataFrame,
    windows: Mapping[date, DateRange],
    by: Mapping[str, Sequence[str]],
    measures: Sequence[str],
    spread: ClientSpread | None,
) -> DataFrame:
    """Compute the funnel for each date's window, zero-filling missing combinations of `date` and the `by` values."""
    groups = GroupSpec(
        "date date",
        "date date",
        {(end,): [(day,) for day in dates] for end, dates in windows.items()},
    )
    touches_in_range = touches.filter(DateRange.spanning(windows.values()).covers())
    counts = count_groups(touches_in_range, groups, list(by), measures, spread)
    schema = ", ".join(["date date", *(f"{name} string" for name in by)])
    grid = create_cross_product_table(
        touches.sparkSession, schema, windows, *by.values()
    )
    return grid.join(counts, grid.columns, "left").fillna(0)


def compute_rolling_history(
    touches: DataFrame,
    as_of_dates: DateRange,
    rules: FunnelRules = FUNNEL_RULES,
    spread: ClientSpread | None = None,
) -> DataFrame:
    """Compute the rolling funnel as of each date in `as_of_dates`."""
    windows = {day: DateRange.rolling(day, rules.window_days) for day in as_of_dates}
    dimensions = {"vertical": rules.verticals, "channel": rules.channels}
    return _count_windows(
        touches, windows, dimensions, MEASURES, spread
    ).withColumnRenamed("date", "as_of")


def compute_month_to_date_progress(
    touches: DataFrame,
    dates: DateRange,
    verticals: Sequence[str] = FUNNEL_RULES.verticals,
    spread: ClientSpread | None = None,
) -> DataFrame:
    """Compute month-to-date distinct users and total leads for each vertical and date."""
    windows = {day: DateRange.month_to_date(day) for day in dates}
    return _count_windows(
        touches, windows, {"vertical": verticals}, ["users", "total_leads"], spread
    )


def compute_vertical_overlap(
    touches: DataFrame, verticals: Sequence[str] = FUNNEL_RULES.verticals
) -> DataFrame:
    """Count the users and lead users shared by each pair of verticals per month, with the Jaccard index of their users."""
    sorted_verticals = sorted(verticals)
    vertical_bit = map_literal_values(
        col("vertical"),
        {name: 1 << index for index, name in enumerate(sorted_verticals)},
    ).cast("bigint")
    profiles = (
        touches.filter(col("client_id").isNotNull())
        .groupBy(month_start().alias("month"), "client_id")
        .agg(
            bit_or(vertical_bit).alias("visited"),
            bit_or(when(col("lead_count") > 0, vertical_bit)).alias("contacted"),
        )
        .groupBy("month", "visited", "contacted")
        .agg(count("*").alias("clients"))
    )

    def count_clients(bits: str, *sides: str) -> Column:
        all_bits_set = " AND ".join(f"bit_get({bits}, {side}) = 1" for side in sides)
        return total(when(F.expr(all_bits_set), col("clients")))

    pairs = [list(pair) for pair in combinations(range(len(sorted_verticals)), 2)]
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return (
        profiles.withColumn("pair", explode(lit(pairs).cast("array<array<int>>")))
        .selectExpr("*", "pair[0] AS a", "pair[1] AS b")
        .groupBy(
            "month",
            *(
                get(lit(sorted_verticals), side).alias(f"vertical_{side}")
                for side in "ab"
            ),
        )
        .agg(
            count_clients("visited", "a").alias("users_a"),
            count_clients("visited", "b").alias("users_b"),
            count_clients("visited", "a", "b").alias("shared_users"),
            count_clients("contacted", "a", "b").alias("shared_lead_users"),
        )
        .filter(col("shared_users") > 0)
        .withColumns(
            {"month": month_label("month"), "jaccard": col("shared_users") / union_size}
        )
    )
