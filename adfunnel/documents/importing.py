"""Parse archived JSON documents into flat, typed tables.

An archive has one document per row: `snapshot_id`, `kind` and `body`. A body is readable if it is a single
complete JSON object whose types match its layout. Missing fields are allowed and unknown keys are ignored.

A document read from a file can be of any size. It is split by period, and each part is validated and cast separately.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    map_keys,
    posexplode,
    when,
)

from adfunnel.dataset import Dataset
from adfunnel.documents import layout, typed_json
from adfunnel.documents.layout import (
    DAILY,
    LIVE,
    MONTHLY,
    PERIOD_KEYS,
    SECTION_KEYS,
    SEGMENT,
)
from adfunnel.documents.splitting import UnreadableDocument, split_body, split_file
from adfunnel.documents.typed_json import (
    StructLayout,
    ArrayLayout,
    MapLayout,
    Layout,
    TupleLayout,
)
from adfunnel.functions.frames import materialize_lookup, union_with_label, union_all
from adfunnel.functions.scalars import total
from adfunnel.operators.periods import ROLLING
from adfunnel.session import materialize, materialize_with_metric, get_parallelism

# Top-level string fields and stored measures for each document kind.
_TIMESTAMP_FIELDS = {
    LIVE: ("generated_at",),
    MONTHLY: ("generated_at", "current_month", "current_month_through"),
    DAILY: ("generated_at", "history_start", "last_day"),
    SEGMENT: ("generated_at", "week_ending"),
}
_MEASURE_FIELDS = {
    LIVE: layout.FUNNEL_FIELDS,
    MONTHLY: layout.FUNNEL_FIELDS_WITHOUT_SAVES,
    DAILY: layout.FUNNEL_FIELDS_WITHOUT_SAVES,
}


def _build_nested_map_layout(depth: int, value_layout: Layout) -> Layout:
    return (
        MapLayout(_build_nested_map_layout(depth - 1, value_layout))
        if depth
        else value_layout
    )


def get_document_layout(kind: str) -> Layout:
    """Return the expected schema for the given document kind."""
    fields: dict[str, Layout] = dict.fromkeys(_TIMESTAMP_FIELDS[kind], "string")
    if kind == SEGMENT:
        row_layout, grand_total_layout = (
            StructLayout({name: spec[1] for name, spec in field_specs.items()})
            for field_specs in (layout.SEGMENT_FIELDS, layout.TOTAL_FIELDS)
        )
        return MapLayout(
            StructLayout(
                fields
                | {
                    "segments": ArrayLayout(row_layout),
                    "grand_total": grand_total_layout,
                }
            )
        )

    section_keys = SECTION_KEYS[kind]
    period_depth = len(PERIOD_KEYS[kind])
    summary_fields = (
        layout.FUNNEL_FIELDS_WITHOUT_SAVES if kind == DAILY else layout.FUNNEL_FIELDS
    )
    fields[section_keys.summary] = _build_nested_map_layout(
        period_depth + 2, StructLayout(dict.fromkeys(summary_fields, "bigint"))
    )
    fields[section_keys.spend] = _build_nested_map_layout(
        period_depth + 1, StructLayout(dict.fromkeys(layout.SPEND_FIELDS, "bigint"))
    )
    if section_keys.campaigns:
        row_layout = {"campaign": "string", "channel": "string"} | dict.fromkeys(
            _MEASURE_FIELDS[kind].values(), "bigint"
        )
        fields[section_keys.campaigns] = _build_nested_map_layout(
            period_depth + 1, ArrayLayout(TupleLayout(row_layout))
        )
    if kind == LIVE:
        fields["window_days"] = "bigint"
    return StructLayout(fields)


class Document(NamedTuple):
    """A validated, split document: typed `parts` in the `parse_documents` format, and `members` as JSON text."""

    parts: DataFrame
    members: DataFrame


def read_document(spark: SparkSession, path: str, kind: str) -> Document:
    """Read a document from a file, with one row per period or vertical. Raises `UnreadableDocument` if invalid."""
    return _parse_fragments(split_file(spark, path, _get_split_depth(kind)), kind)


def split_document(body_df: DataFrame, kind: str) -> Document:
    """Like `read_document`, but read from the `body` column of a single-row DataFrame."""
    return _parse_fragments(split_body(body_df, _get_split_depth(kind)), kind)


def _get_split_depth(kind: str) -> int:
    return 1 if kind == SEGMENT else 2


def _parse_fragments(fragments_df: DataFrame, kind: str) -> Document:
    validated_df = fragments_df.select(
        lit(1).cast("bigint").alias("snapshot_id"),
        "node",
        _is_readable(kind).alias("readable"),
    )
    parts_df, all_readable = materialize_with_metric(
        _with_parsed_document(validated_df, kind), bool_and("readable")
    )
    if not all_readable:
        raise UnreadableDocument(f"it doesn't have the types of a {kind} document")
    return Document(parts_df, fragments_df.drop("node"))


def _is_readable(kind: str) -> Column:
    return isnotnull("node") & typed_json.fits(
        "node", get_document_layout(kind)
    ).eqNullSafe(True)


def _validate_documents(archive_df: DataFrame, kind: str) -> DataFrame:
    """Return the documents of the given kind with their root `node` and a `readable` flag."""
    # Wrap the parse in a generator expression so Spark evaluates it once instead of once per reference.
    root_node = explode(array(typed_json.parse_single_value(col("body")))).alias("node")
    documents_df = archive_df.filter(col("kind") == kind).select(
        "snapshot_id", "body", root_node
    )
    return documents_df.withColumn("readable", _is_readable(kind))


def _with_parsed_document(validated_df: DataFrame, kind: str) -> DataFrame:
    document = when(
        col("readable"), typed_json.cast_to_layout("node", get_document_layout(kind))
    )
    return validated_df.select(
        "snapshot_id", "readable", explode(array(document)).alias("document")
    )


def parse_documents(archive_df: DataFrame, kind: str) -> DataFrame:
    """Parse each body of the given kind into `snapshot_id`, `readable` and a typed `document` (null if unreadable)."""
    return _with_parsed_document(_validate_documents(archive_df, kind), kind)


def parse_periods(archive_df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Return the parsed readable documents of the given kind, and the `snapshot_id` of each unreadable one.

    For monthly and daily documents, the reading task only validates syntax. Periods are repartitioned and cast in
    other tasks, so each document yields multiple rows, each with a single-period `document`.
    """
    if PERIOD_KEYS.get(kind):
        period_nodes = posexplode(
            expr(get_document_layout(kind).divided("node"))
        ).alias("part", "node")
        periods_df = _validate_documents(archive_df, kind).select(
            "snapshot_id", period_nodes
        )
        repartitioned_df = periods_df.repartition(
            get_parallelism(archive_df.sparkSession), "snapshot_id", "part"
        )
        parts_df = materialize(
            _with_parsed_document(
                repartitioned_df.withColumn("readable", _is_readable(kind)), kind
            )
        )
    else:
        parts_df = materialize(parse_documents(archive_df, kind))
    unreadable_df = parts_df.filter(~col("readable")).select("snapshot_id").distinct()
    return (
        parts_df.join(materialize_lookup(unreadable_df), "snapshot_id", "left_anti"),
        unreadable_df,
    )


def _get_latest_readable(archive_df: DataFrame, kind: str) -> DataFrame:
    return (
        _validate_documents(archive_df, kind)
        .filter("readable")
        .orderBy(desc("snapshot_id"))
        .limit(1)
    )


def get_latest_body(archive_df: DataFrame, kind: str) -> DataFrame:
    """Return the raw body of the latest readable document of the given kind, or an empty DataFrame if none exists."""
    return _get_latest_readable(archive_df, kind).select("body")


def get_latest_document(archive_df: DataFrame, kind: str) -> DataFrame:
    """Return the latest readable document of the given kind, parsed, or an empty DataFrame if none exists."""
    return _with_parsed_document(_get_latest_readable(archive_df, kind), kind)


def _unnest(
    documents_df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Explode one nested map level per name in `key_cols`, returning those columns and the remaining `node`."""
    df = documents_df.select("snapshot_id", *extra_cols, col(path).alias("node"))
    for key in key_cols:
        df = df.select(*df.columns[:-1], explode("node").alias(key, "node"))
    return df


def _parse_iso_date(date_str: Column) -> Column:
    return when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        date_str.try_cast("date"),
    )


def flatten_dataset(documents_df: DataFrame, kind: str) -> Dataset:
    """Flatten parsed live, monthly or daily documents into tables, keeping `snapshot_id` on each row."""
    section_keys = SECTION_KEYS[kind]
    period_keys = PERIOD_KEYS[kind]

    def flatten_objects(
        section: str, key_cols: Sequence[str], fields: Mapping[str, str]
    ) -> DataFrame:
        field_exprs = (f"node.{field} AS {column}" for field, column in fields.items())
        return _unnest(documents_df, f"document.{section}", key_cols).selectExpr(
            "snapshot_id", *key_cols, *field_exprs
        )

    def flatten_arrays(section: str, key_cols: Sequence[str]) -> DataFrame:
        return (
            _unnest(documents_df, f"document.{section}", key_cols)
            .select("snapshot_id", *key_cols, posexplode("node").alias("index", "item"))
            .selectExpr("snapshot_id", *key_cols, "index + 1 AS rank", "item.*")
        )

    dataset = Dataset(
        summary=flatten_objects(
            section_keys.summary,
            [*period_keys, "vertical", "channel"],
            _MEASURE_FIELDS[kind],
        ),
        campaigns=(
            flatten_arrays(section_keys.campaigns, [*period_keys, "vertical"])
            if section_keys.campaigns
            else None
        ),
        spend=flatten_objects(
            section_keys.spend, [*period_keys, "campaign"], layout.SPEND_FIELDS
        ),
    )
    if kind == DAILY:
        return dataset.map(
            lambda df: df.withColumn("date", _parse_iso_date(col("date"))).dropna(
                subset="date"
            )
        )
    return dataset


def extract_segment_entries(documents_df: DataFrame) -> DataFrame:
    """Explode parsed segment documents into one row per vertical, with its entry as `node` and its `week_ending`."""
    return _unnest(documents_df, "document", ["vertical"]).withColumn(
        "week_ending", _parse_iso_date(col("node.week_ending"))
    )


def flatten_segments(documents_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten parsed segment documents into segment rows and grand totals."""

    def build_field_exprs(fields: Mapping[str, tuple[str, str]]) -> list[str]:
        return [f"item.{field} AS {column}" for field, (column, _) in fields.items()]

    key_cols = ["snapshot_id", "vertical", "week_ending"]
    verticals_df = extract_segment_entries(documents_df)
    segments_df = verticals_df.select(
        *key_cols, posexplode("node.segments").alias("index", "item")
    )
    grand_totals_df = verticals_df.select(
        *key_cols, col("node.grand_total").alias("item")
    ).dropna(subset="item")
    return (
        segments_df.selectExpr(
            *key_cols, "index + 1 AS rank", *build_field_exprs(layout.SEGMENT_FIELDS)
        ),
        grand_totals_df.selectExpr(*key_cols, *build_field_exprs(layout.TOTAL_FIELDS)),
    )


def summarize_periods(documents_df: DataFrame, kind: str) -> DataFrame:
    """Return the generation timestamp, row counts and totals for each `period` of each parsed document.

    The period is "rolling", a month or a date. For segment documents, it is the vertical.
    """
    if kind == SEGMENT:
        segments_df, grand_totals_df = flatten_segments(documents_df)
        timestamps_df = extract_segment_entries(documents_df).select(
            "snapshot_id", "vertical", "node.generated_at"
        )
        sections_df = union_with_label(
            "section", summary=segments_df, total=grand_totals_df
        ).join(timestamps_df, ["snapshot_id", "vertical"])
        period = col("vertical")
    else:
        timestamps_df = documents_df.groupBy("snapshot_id").agg(
            F.max("document.generated_at").alias("generated_at")
        )
        sections_df = (
            flatten_dataset(documents_df, kind)
            .stacked()
            .join(timestamps_df, "snapshot_id")
        )
        period = (
            lit(ROLLING) if kind == LIVE else col(*PERIOD_KEYS[kind]).cast("string")
        )

    def sum_for_section(col_name: str, section: str) -> Column:
        value = col(col_name) if col_name in sections_df.columns else lit(0)
        return total(when(col("section") == section, value)).alias(col_name)

    return sections_df.groupBy(
        "snapshot_id", period.alias("period"), "generated_at"
    ).agg(
        count_if(col("section") == "summary").alias("entries"),
        sum_for_section("total_leads", "summary"),
        sum_for_section("save_users", "summary"),
        count_if(col("section") == "campaign").alias("campaign_rows"),
        sum_for_section("spend", "spend"),
    )


def _build_document_report(archive_df: DataFrame, kind: str) -> DataFrame:
    documents_df = parse_documents(archive_df, kind)
    summary_path = f"document.{SECTION_KEYS[kind].summary}"
    extra_cols = ["document.current_month"] if kind == MONTHLY else []
    summary_df = _unnest(
        documents_df,
        summary_path,
        [*PERIOD_KEYS[kind], "vertical", "channel"],
        extra_cols,
    )
    if kind == MONTHLY:
        summary_df = summary_df.filter(col("month") == col("current_month"))
    user_totals_df = summary_df.groupBy("snapshot_id").agg(
        total("node.dau").alias("users")
    )

    readable = col("readable")
    periods = when(
        readable & lit(kind != LIVE),
        coalesce(array_distinct(map_keys(summary_path)), array()),
    )
    cursor_ok = lit(None).cast("boolean")
    if kind == DAILY:
        last_day = col("document.last_day")
        cursor_ok = when(
            array_size(periods) > 0, last_day.eqNullSafe(array_max(periods))
        )
    report_cols = {
        "periods": array_size(periods).cast("bigint"),
        "first_period": array_min(periods),
        "last_period": array_max(periods),
        "cursor_ok": cursor_ok,
    }
    user_cell_sum = when(readable, coalesce("users", lit(0))).alias("user_cell_sum")
    report_df = documents_df.withColumns(report_cols).join(
        user_totals_df, "snapshot_id", "left"
    )
    return report_df.select(
        "snapshot_id", lit(kind).alias("kind"), "readable", user_cell_sum, *report_cols
    )


def report_documents(archive_df: DataFrame) -> DataFrame:
    """Report each funnel document's readability, period coverage, and whether its `last_day` cursor matches its data.

    `user_cell_sum` sums summary rows, so it is a checksum rather than a distinct user count.
    """
    return union_all(_build_document_report(archive_df, kind) for kind in SECTION_KEYS)
