"""Export the flat datasets as the nested JSON documents that the dashboard loads."""

import json
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    to_json,
)

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.dataset import Dataset
from adfunnel.documents import layout
from adfunnel.documents.json_file import (
    MEMBER_SCHEMA,
    build_containers,
    build_list_items,
    build_object_members,
    merge_members,
    write_json,
)
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY, PERIOD_KEYS, SECTION_KEYS
from adfunnel.documents.splitting import split_file
from adfunnel.functions.dates import month_of
from adfunnel.functions.frames import create_literal_table, union_all
from adfunnel.functions.json_text import to_json_array, json_scalar
from adfunnel.sources.files import HadoopFileSystem


def _to_json_object(fields: Mapping[str, str]) -> Column:
    field_exprs = (f"{column} AS {field}" for field, column in fields.items())
    return to_json(
        expr(f"struct({', '.join(field_exprs)})"), {"ignoreNullFields": "false"}
    )


def _format_timestamp(generated_at: datetime) -> str:
    return generated_at.astimezone(UTC).isoformat(timespec="seconds")


def _build_header(
    spark: SparkSession,
    kind: str,
    generated_at: datetime,
    metadata: Mapping[str, object],
) -> DataFrame:
    """Build the top-level metadata fields and section containers. Sections are written even when empty."""
    metadata = {"generated_at": _format_timestamp(generated_at), **metadata}
    scalar_rows = [
        ([], False, name, json.dumps(value, default=str))
        for name, value in metadata.items()
    ]
    section_rows = [([name], False, None, None) for name in SECTION_KEYS[kind] if name]
    return create_literal_table(spark, scalar_rows + section_rows, MEMBER_SCHEMA)


def _build_dataset_members(
    dataset: Dataset, kind: str, generated_at: datetime, metadata: Mapping[str, object]
) -> DataFrame:
    section_keys = SECTION_KEYS[kind]
    period_cols = [col(key) for key in PERIOD_KEYS[kind]]
    vertical = col("vertical")
    campaign = col("campaign")

    def get_funnel_fields(df: DataFrame) -> dict[str, str]:
        return {
            field: column
            for field, column in layout.FUNNEL_FIELDS.items()
            if column in df.columns
        }

    # JSON keys can't be null, so a null campaign is keyed as "null". A campaign actually named "null" takes precedence.
    spend_df = dataset.spend.groupBy(
        *period_cols, coalesce(campaign, lit("null")).alias("name")
    ).agg(
        *(
            max_by(column, campaign.isNotNull()).alias(column)
            for column in layout.SPEND_FIELDS.values()
        )
    )
    spend_path = [lit(section_keys.spend), *period_cols]
    summary_path = [lit(section_keys.summary), *period_cols, vertical]
    member_dfs = [
        _build_header(dataset.summary.sparkSession, kind, generated_at, metadata),
        build_object_members(
            dataset.summary,
            summary_path,
            col("channel"),
            _to_json_object(get_funnel_fields(dataset.summary)),
        ),
        build_object_members(
            spend_df, spend_path, col("name"), _to_json_object(layout.SPEND_FIELDS)
        ),
    ]
    if section_keys.campaigns:
        campaign_json = to_json_array(
            "campaign", "channel", *get_funnel_fields(dataset.campaigns).values()
        )
        campaigns_path = [lit(section_keys.campaigns), *period_cols, vertical]
        member_dfs += [
            build_list_items(
                dataset.campaigns, campaigns_path, col("rank"), campaign_json
            ),
            build_containers(dataset.summary, campaigns_path, is_list=True),
            build_containers(dataset.summary, spend_path),
        ]
    return union_all(member_dfs)


def export_live(
    dataset: Dataset,
    path: str,
    generated_at: datetime,
    rules: FunnelRules = FUNNEL_RULES,
) -> None:
    """Write the rolling-window dataset. Its summary and ranked campaigns include `save_users`."""
    write_json(
        _build_dataset_members(
            dataset, LIVE, generated_at, {"window_days": rules.window_days}
        ),
        path,
    )


def _exclude_adopted_rows(dataset: Dataset, adopted: DataFrame | None) -> Dataset:
    return (
        dataset
        if adopted is None
        else dataset.map(lambda df: df.filter(~col("adopted")))
    )


def export_monthly(
    dataset: Dataset,
    path: str,
    generated_at: datetime,
    through: date | None,
    adopted: DataFrame | None = None,
) -> None:
    """Write the monthly history, with `through` as the current month's cutoff date. Saves are written as 0.

    `adopted` holds the members of a previously imported document, the source of the rows flagged `adopted`. Its
    months and top-level keys are written unchanged unless they have since been recomputed.
    """
    computed_dataset = _exclude_adopted_rows(
        dataset._replace(summary=dataset.summary.withColumn("save_users", lit(0))),
        adopted,
    )
    metadata = (
        {"current_month": month_of(through), "current_month_through": through}
        if through
        else {}
    )
    members_df = _build_dataset_members(
        computed_dataset, MONTHLY, generated_at, metadata
    )
    write_json(
        members_df if adopted is None else merge_members(adopted, members_df), path
    )


def export_daily(
    dataset: Dataset,
    path: str,
    generated_at: datetime,
    as_of: date,
    rules: FunnelRules = FUNNEL_RULES,
    adopted: DataFrame | None = None,
) -> None:
    """Write the daily history. `last_day` is the latest day with traffic, or `as_of` if there is none.

    `adopted` is merged as in `export_monthly`, except that spend is upserted, so a day retains its other campaigns.
    """
    max_date_df = dataset.summary.agg(coalesce(F.max("date"), lit(as_of)).alias("date"))
    last_day_df = build_object_members(
        max_date_df, [], lit("last_day"), json_scalar("date")
    )
    metadata = {"history_start": rules.history_start}
    members_df = _build_dataset_members(
        _exclude_adopted_rows(dataset, adopted), DAILY, generated_at, metadata
    ).unionByName(last_day_df)
    write_json(
        (
            members_df
            if adopted is None
            else merge_members(adopted, members_df, SECTION_KEYS[DAILY].spend)
        ),
        path,
    )


def export_segments(
    segments_df: DataFrame,
    grand_totals_df: DataFrame,
    path: str,
    generated_at: datetime,
) -> None:
    """Upsert each given vertical's weekly entry, preserving other verticals' entries in an existing file.

    Raises `UnreadableDocument` if the existing file can't be parsed, since overwriting it would lose those entries.
    """
    vertical_path = [col("vertical")]
    segment_json, total_json = (
        _to_json_object({field: column for field, (column, _) in fields.items()})
        for fields in (layout.SEGMENT_FIELDS, layout.TOTAL_FIELDS)
    )
    header_fields = {
        "week_ending": json_scalar("week_ending"),
        "generated_at": lit(json.dumps(_format_timestamp(generated_at))),
        "grand_total": total_json,
    }
    header_entries = explode(
        map_from_arrays(lit(list(header_fields)), array(*header_fields.values()))
    )
    # The layout includes `extra_users_needed` in the grand total, but it is always written as 0.
    headers_df = grand_totals_df.withColumn("extra_users_needed", lit(0.0)).select(
        "vertical", header_entries
    )

    member_dfs = [
        build_object_members(headers_df, vertical_path, col("key"), col("value")),
        build_containers(
            grand_totals_df, [*vertical_path, lit("segments")], is_list=True
        ),
        build_list_items(
            segments_df, [*vertical_path, lit("segments")], col("rank"), segment_json
        ),
    ]
    spark = segments_df.sparkSession
    members_df = union_all(member_dfs)
    if HadoopFileSystem(spark).exists(path):
        members_df = merge_members(
            split_file(spark, path, depth=1).drop("node"), members_df
        )
    write_json(members_df, path)
