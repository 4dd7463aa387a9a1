"""Splits a JSON object into members in parallel, regardless of formatting, so no task loads the whole document.

The text is read as comma-delimited records, so even a single-line file can be distributed across tasks. Running totals
over the records identify the commas inside string literals and the nesting depth of the rest. Splitting at the commas
up to the requested depth yields *fragments* of one member each. With its enclosing brackets restored, a fragment is a
small document with the same layout, and the full document is well-formed if and only if all of these are.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    lpad,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    substr,
    translate,
    when,
)

from adfunnel.documents import typed_json
from adfunnel.functions.frames import materialize_lookup
from adfunnel.session import materialize, materialize_with_metric, get_parallelism
from adfunnel.sources.files import HadoopFileSystem

_JSON_WHITESPACE = " \t\r\n"
_KEY_PREFIX_PATTERN = r'("(?:[^"\\]++|\\.)*+")\s*+:\s*+'


class UnreadableDocument(ValueError):
    """Raised when a document is not a single complete JSON object or does not match its layout's types."""


def split_file(spark: SparkSession, path: str, depth: int) -> DataFrame:
    """Split the JSON object in a file into its members at nesting level `depth`, which must be 1 or 2.

    Rows use the member schema that `write_json` expects, with the original text preserved except for line breaks. Each
    row also has a `node` for `typed_json`: the document reduced to that member. For duplicate keys, the last one wins.
    Raises `UnreadableDocument` unless the file contains exactly one complete object.
    """
    records_df = spark.read.text(path, lineSep=",").select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("text"),
    )
    return _extract_members(
        _split_into_fragments(records_df, depth, HadoopFileSystem(spark).size(path)),
        depth,
    )


def split_body(document_df: DataFrame, depth: int) -> DataFrame:
    """Like `split_file`, but read the JSON from the `body` column of a single-row DataFrame."""
    records_df = document_df.select(
        lit(0).alias("split"), posexplode(split("body", ",")).alias("serial", "text")
    )
    return _extract_members(_split_into_fragments(records_df, depth), depth)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise UnreadableDocument(message)


def _add_running_totals(
    records_df: DataFrame, **columns: Column
) -> tuple[DataFrame, Row]:
    """Add `columns` and their sums over all preceding records (`<name>_before`). Also return the grand totals.

    Each split is summed independently, so the unpartitioned window only processes one row per split.
    """

    def sum_preceding(name: str, window: Window) -> Column:
        return F.sum(name).over(window) - col(name)

    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]
    values_df, totals = materialize_with_metric(
        records_df.withColumns(columns), struct(*sum_exprs)
    )
    split_offsets = struct(
        *(sum_preceding(name, Window.orderBy("split")).alias(name) for name in columns)
    )
    offsets_df = (
        values_df.groupBy("split")
        .agg(*sum_exprs)
        .select("split", split_offsets.alias("earlier"))
    )
    split_window = Window.partitionBy("split").orderBy("serial")
    running_totals = {
        f"{name}_before": col("earlier")[name] + sum_preceding(name, split_window)
        for name in columns
    }
    return (
        values_df.join(broadcast(offsets_df), "split")
        .withColumns(running_totals)
        .drop("earlier"),
        totals,
    )


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _split_into_fragments(
    records_df: DataFrame, depth: int, file_bytes: int | None = None
) -> DataFrame:
    """Group records into fragments, each with its ID (`piece`), top-level `member`, `text`, and start and end depth."""
    text_without_escapes = regexp_replace("text", r"(?s)\\.", "")
    quote_counts_df, totals = _add_running_totals(
        records_df,
        quotes=_count_chars(text_without_escapes, '"'),
        bytes=octet_length("text") + 1,
    )
    # The text reader silently drops a byte order mark and a trailing comma, so only the file size can detect them.
    _require(
        file_bytes in (None, totals.bytes - 1),
        "it is empty, or has stray characters around its object",
    )
    _require(totals.quotes % 2 == 0, "it ends within a string")

    in_string = col("quotes_before") % 2 == 1
    text_without_strings = regexp_replace(
        concat(when(in_string, '"').otherwise(""), text_without_escapes),
        r'"[^"]*+"?',
        "",
    )
    depths_df, totals = _add_running_totals(
        quote_counts_df,
        depth=_count_chars(text_without_strings, "{[")
        - _count_chars(text_without_strings, "}]"),
    )
    _require(totals.depth == 0, "its brackets don't balance")

    def flag_boundary(max_depth: int) -> Column:
        return (~in_string & (col("depth_before") <= max_depth)).cast("int")

    boundaries_df, _ = _add_running_totals(
        depths_df, member=flag_boundary(1), piece=flag_boundary(depth)
    )
    id_columns = [
        (col(f"{name}_before") + col(name)).alias(name) for name in ("member", "piece")
    ]
    sorted_records = sort_array(collect_list(struct("split", "serial", "text")))
    from_depth = min_by("depth_before", struct("split", "serial"))
    return materialize(
        boundaries_df.select(
            "split", "serial", "text", "depth", "depth_before", *id_columns
        )
        .repartition(get_parallelism(records_df.sparkSession), "piece")
        .groupBy("member", "piece")
        .agg(
            btrim(array_join(sorted_records["text"], ","), lit(_JSON_WHITESPACE)).alias(
                "text"
            ),
            from_depth.alias("from_depth"),
            (from_depth + F.sum("depth")).alias("to_depth"),
        )
    )


def _extract_raw_key(member: Column) -> Column:
    return regexp_extract(member, rf"(?s)\A{_KEY_PREFIX_PATTERN}", 1)


def _extract_value(member: Column) -> Column:
    return regexp_replace(member, rf"(?s)\A{_KEY_PREFIX_PATTERN}", "")


def _decode_key(raw_key: Column) -> Column:
    return get(from_json(concat(lit("["), raw_key, lit("]")), "array<string>"), 0)


def _strip_brackets(container: Column) -> Column:
    return btrim(
        substr(container, lit(2), length(container) - 2), lit(_JSON_WHITESPACE)
    )


def _summarize_sections(fragments_df: DataFrame) -> DataFrame:
    """Return each top-level member's raw key (`label`), decoded key (`section`) and `opening` bracket.

    `current` flags the last occurrence of each key.
    """
    member = regexp_replace("text", r"\A\{\s*+", "")
    first_fragments_df = fragments_df.filter(col("from_depth") <= 1).select(
        "member",
        col("piece").alias("first_piece"),
        _extract_raw_key(member).alias("label"),
        regexp_extract(_extract_value(member), r"\A[{\[]", 0).alias("opening"),
    )
    is_last = col("member") == F.max("member").over(Window.partitionBy("section"))
    return first_fragments_df.withColumn(
        "section", _decode_key(col("label"))
    ).withColumn("current", is_last)


def _fragment_to_document() -> Column:
    """Wrap a fragment as a standalone document, or return null if an adjacent comma is invalid JSON syntax."""
    text, from_depth, to_depth, opening = map(
        col, ("text", "from_depth", "to_depth", "opening")
    )
    has_valid_start = (col("piece") == 1) | (
        (from_depth > 0) & ~left(text, lit(1)).isin("", "}", "]")
    )
    has_valid_end = (to_depth == 0) | ~right(text, lit(1)).isin("{", "[")
    prefixes = array(lit(""), lit("{"), concat(lit("{"), "label", lit(":"), opening))
    suffixes = array(
        lit(""), lit("}"), concat(translate(opening, "{[", "}]"), lit("}"))
    )
    body = concat(
        get(prefixes, from_depth.cast("int")), text, get(suffixes, to_depth.cast("int"))
    )
    return when(has_valid_start & has_valid_end, body)


def _extract_members(fragments_df: DataFrame, depth: int) -> DataFrame:
    is_nested = (col("opening") != "") & lit(depth > 1)
    in_list = (col("opening") == "[") & lit(depth > 1)
    section = col("section")
    section_json = col("whole")
    inner_json = _strip_brackets(col("whole"))
    position = lpad((col("piece") - col("first_piece")).cast("string"), 19, "0")
    json = (
        when(in_list, inner_json)
        .when(is_nested, _extract_value(inner_json))
        .otherwise(section_json)
    )
    parsed_df = (
        fragments_df.join(
            materialize_lookup(_summarize_sections(fragments_df)), "member"
        )
        .withColumn("body", _fragment_to_document())
        .withColumn("whole", _extract_value(_strip_brackets(col("body"))))
        .select(
            *("member", "piece", "current"),
            when(is_nested, array(section)).otherwise(array()).alias("parent"),
            in_list.alias("in_list"),
            when(in_list, position)
            .when(is_nested, _decode_key(_extract_raw_key(inner_json)))
            .otherwise(section)
            .alias("key"),
            nullif(translate(json, "\r\n", ""), lit("")).alias("json"),
            typed_json.parse_single_value(col("body")).alias("node"),
        )
    )
    members_df, is_well_formed = materialize_with_metric(
        parsed_df, bool_and(col("node").startswith("{").eqNullSafe(True))
    )
    _require(is_well_formed, "it is no well-formed JSON object")

    last_fragment_id = F.max("piece").over(Window.partitionBy("member", "key"))
    superseded_df = (
        members_df.select("piece", last_fragment_id.alias("last"))
        .filter(col("piece") < col("last"))
        .drop("last")
    )
    deduplicated_df = members_df.filter("current").join(
        materialize_lookup(superseded_df), "piece", "left_anti"
    )
    return deduplicated_df.select("parent", "in_list", "key", "json", "node")
