"""Distributed writer and reader for a single nested JSON file that never load the whole document at once.

A document is represented as a DataFrame of *members*, one per row:

- `parent`: the key path of the object or list that contains the member;
- `in_list`: whether that container is a list;
- `key`: the member's name or, in a list, any string that sorts in the desired order;
- `json`: the value as JSON text. A row with a null value only ensures that `parent` exists.

Each member is written as one line, indented by its depth and with a leading comma where needed. Within an object,
members precede nested containers. This format allows lines to be rendered, sorted and read back in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    get,
    inline,
    isnull,
    json_object_keys,
    last,
    left,
    length,
    lit,
    lpad,
    ltrim,
    monotonically_increasing_id,
    repeat,
    replace,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from adfunnel.functions.frames import create_literal_table
from adfunnel.functions.json_text import (
    json_scalar,
    parse_list_nodes,
    nesting_depth,
    node_to_json,
    parse_object_nodes,
)
from adfunnel.session import materialize, materialize_with_metric
from adfunnel.sources.files import HadoopFileSystem

MEMBER_SCHEMA = "parent array<string>, in_list boolean, key string, json string"

# Sort key prefixes that order the lines within a container.
_VALUE, _NESTED, _CLOSE = "0", "1", "2"


def _build_members(
    df: DataFrame, parent: Sequence[Column], in_list: bool, key: Column, json: Column
) -> DataFrame:
    path = array(*(part.cast("string") for part in parent)).cast("array<string>")
    return df.select(path, lit(in_list), key.cast("string"), json.cast("string")).toDF(
        "parent", "in_list", "key", "json"
    )


def build_object_members(
    df: DataFrame, parent: Sequence[Column], name: Column, json: Column
) -> DataFrame:
    """Build one object member per row. Names must be unique within their object."""
    return _build_members(df, parent, False, name, json)


def build_list_items(
    df: DataFrame, parent: Sequence[Column], position: Column, json: Column
) -> DataFrame:
    """Build one list item per row, ordered by `position`."""
    return _build_members(
        df, parent, True, lpad(position.cast("string"), 19, "0"), json
    )


def build_containers(
    df: DataFrame, path: Sequence[Column], is_list: bool = False
) -> DataFrame:
    """Build placeholder members so that the object or list at each row's `path` is written even if it is empty."""
    return _build_members(df, path, is_list, lit(None), lit(None))


def _member_path() -> Column:
    """Return a member's key path. Lists are always replaced as a whole, so list items use the path of their list."""
    is_unnamed = col("in_list") | isnull("json")
    return when(is_unnamed, col("parent")).otherwise(array_append("parent", col("key")))


def merge_members(
    existing_df: DataFrame, updates_df: DataFrame, merge_under: str | None = None
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, dropping existing members at an updated path or any of its ancestors.

    Objects under the top-level key `merge_under` are merged instead, so they keep their other members.
    """
    path_prefixes = transform(
        _member_path(), lambda _, i: F.slice(_member_path(), 1, i + 1)
    )
    updated_paths_df = materialize(
        updates_df.select(explode(path_prefixes).alias("written")).distinct()
    )
    is_updated = _member_path() == col("written")
    if merge_under:
        objects_df = existing_df.filter(col("parent") == lit([merge_under])).filter(
            col("json").startswith("{")
        )
        children_df = objects_df.join(
            updated_paths_df, is_updated, "left_semi"
        ).withColumn("it", explode(parse_object_nodes(col("json"))))
        existing_df = existing_df.union(
            children_df.select(
                _member_path(), lit(False), "it.key", node_to_json(col("it"))
            )
        )
    return existing_df.join(updated_paths_df, is_updated, "left_anti").unionByName(
        updates_df
    )


def _format_key_prefix(name: Column) -> Column:
    return concat(json_scalar(name), lit(": "))


def _collect_containers(member_lines_df: DataFrame) -> DataFrame:
    """Return each `container` on any member's path, with `is_list` and its first child's sort key (`first_slot`)."""
    path, depth = col("container"), col("depth")
    is_parent = depth == array_size(path)
    ancestors_df = member_lines_df.withColumn(
        "depth", explode(sequence(lit(0), array_size(path)))
    )
    return ancestors_df.groupBy(F.slice(path, 1, depth).alias("container")).agg(
        bool_or(is_parent & col("in_list")).alias("is_list"),
        F.min(when(is_parent, col("slot")).otherwise(get(path, depth))).alias(
            "first_slot"
        ),
    )


def _build_bracket_lines(containers_df: DataFrame) -> DataFrame:
    """Build each container's opening line, which belongs to its parent, and its closing line."""

    def build_line(container: Column, sort_key: Column, text: Column) -> Column:
        return struct(
            container.alias("container"), sort_key.alias("slot"), text.alias("text")
        )

    path = col("container")
    is_list = col("is_list")
    last_segment = element_at(path, -1)
    opening_text = concat(
        _format_key_prefix(substr(last_segment, lit(2))),
        when(is_list, "[").otherwise("{"),
    )
    bracket_lines = array(
        build_line(F.slice(path, 1, array_size(path) - 1), last_segment, opening_text),
        build_line(path, lit(_CLOSE), when(is_list, "]").otherwise("}")),
    )
    root_rows = [([], "", "{"), ([], _CLOSE, "}")]
    root_df = create_literal_table(
        containers_df.sparkSession,
        root_rows,
        "container array<string>, slot string, text string",
    )
    return containers_df.select(
        inline(when(array_size(path) > 0, bracket_lines))
    ).unionByName(root_df)


def write_json(members_df: DataFrame, path: str) -> None:
    """Atomically create or replace the file at `path`, so readers never see a partial document."""
    json, sort_key = col("json"), col("slot")
    member_lines_df = materialize(
        members_df.select(
            transform("parent", lambda name: concat(lit(_NESTED), name)).alias(
                "container"
            ),
            when(json.isNotNull(), concat(lit(_VALUE), "key")).alias("slot"),
            when(col("in_list"), json)
            .otherwise(concat(_format_key_prefix(col("key")), json))
            .alias("text"),
            "in_list",
        )
    )
    containers_df = _collect_containers(member_lines_df)
    lines_df = (
        member_lines_df.filter(sort_key.isNotNull())
        .drop("in_list")
        .unionByName(_build_bracket_lines(containers_df))
    )
    is_content = sort_key.startswith(_VALUE) | sort_key.startswith(_NESTED)
    indent = repeat(lit(" "), array_size("container") + is_content.cast("int"))
    comma = when(is_content & (sort_key > col("first_slot")), ",").otherwise("")
    sorted_df = lines_df.join(containers_df, "container", "left").orderBy(
        array_append("container", sort_key)
    )
    HadoopFileSystem(members_df.sparkSession).write_lines(
        path, sorted_df.select(concat(indent, comma, "text"))
    )


def _append_json_pointer(parent: Column, key: Column) -> Column:
    escaped_key = replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))
    return concat(parent, lit("/"), escaped_key)


def _read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Return the member lines and container opening lines (flagged by `opens`), and the maximum container depth.

    Each opening line starts a new `run` within its file split.
    """
    text = ltrim("value", lit(" ,"))
    lines_df = spark.read.text(path).select(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        (length("value") - length(ltrim("value"))).alias("depth"),
        text.alias("text"),
        (text.endswith("{") | text.endswith("[")).alias("opens"),
    )
    split_window = Window.partitionBy("split").orderBy("serial")
    with_runs_df = lines_df.filter(~col("text").isin("}", "]")).withColumn(
        "run", count_if("opens").over(split_window)
    )
    return materialize_with_metric(
        with_runs_df, F.max(when(col("opens"), col("depth")))
    )


def _resolve_run_paths(lines_df: DataFrame, max_depth: int) -> DataFrame:
    """Return each run's parent `path` and the offset (`shift`) that converts its `serial` values to list indexes.

    The parent is the most recently opened container, which may be in an earlier split. Finding it requires an
    unpartitioned window, but only over one row per container and split.
    """
    is_opening = col("opens")
    text = col("text")
    depth = col("depth")
    container_key = json_object_keys(
        concat(lit("{"), left(text, length(text) - 1), lit("null}"))
    )[0]
    runs_df = lines_df.groupBy("split", "run").agg(
        F.max(when(is_opening, depth)).alias("depth"),
        F.max(
            when(is_opening & (depth > 0), _append_json_pointer(lit(""), container_key))
        ).alias("step"),
        F.max(when(is_opening, text.endswith("["))).alias("is_list"),
        F.min(when(~is_opening, col("serial"))).alias("first_serial"),
        count_if(~is_opening).alias("size"),
    )
    file_window = Window.orderBy("split", "run")

    def forward_fill(value: Column) -> Column:
        return last(value, ignorenulls=True).over(file_window)

    path_segments = [
        when(
            forward_fill(depth) >= level,
            forward_fill(when(depth == level, col("step"))),
        )
        for level in range(1, max_depth + 1)
    ]
    preceding_count = col("members_through") - col("size")
    first_index = preceding_count - forward_fill(
        when(depth.isNotNull(), preceding_count)
    )
    return runs_df.withColumn(
        "members_through", F.sum("size").over(file_window)
    ).select(
        "split",
        "run",
        concat_ws("", *path_segments).alias("path"),
        forward_fill(col("is_list")).alias("in_list"),
        (first_index - col("first_serial")).alias("shift"),
    )


def _flatten_scalars(path: Column, members_json: Column) -> Column:
    """Flatten members of the container at `path` into scalar nodes, each with its JSON Pointer as `key`.

    Each iteration expands one nesting level and copies the accumulator, so iterations are limited to the actual depth.
    """

    def is_container(node: Column) -> Column:
        return (~node.is_string & left(node.text, lit(1)).isin("{", "[")).eqNullSafe(
            True
        )

    def parse_children(node: Column) -> Column:
        children = when(
            node.text.startswith("{"), parse_object_nodes(node.text)
        ).otherwise(parse_list_nodes(node.text))
        return transform(
            children,
            lambda child: child.withField(
                "key", _append_json_pointer(node.key, child.key)
            ),
        )

    def expand_level(state: Column, _: Column) -> Column:
        scalars, pending = state[0], state[1]
        next_level = flatten(transform(F.filter(pending, is_container), parse_children))
        next_state = array(
            concat(scalars, F.filter(pending, lambda node: ~is_container(node))),
            next_level,
        )
        return when(exists(pending, is_container), next_state).otherwise(state)

    root_node = struct(path, concat(lit("{"), members_json, lit("}")), lit(False))
    state_schema = "array<array<struct<key: string, text: string, is_string: boolean>>>"
    initial_state = array(array(), array(root_node)).cast(state_schema)
    levels = sequence(lit(0), nesting_depth(members_json))
    return aggregate(levels, initial_state, expand_level, lambda state: flatten(state))


def read_scalars(spark: SparkSession, path: str) -> DataFrame:
    """Read every scalar in a file written by `write_json` as a JSON Pointer `path` and a text or numeric value.

    Booleans are returned as text, and both values are null for a JSON null. A missing file yields no rows.
    """
    if not HadoopFileSystem(spark).exists(path):
        return create_literal_table(
            spark, [], "path string, text_value string, number_value double"
        )
    lines_df, max_depth = _read_lines(spark, path)
    index_prefix = when(
        col("in_list"),
        _format_key_prefix((col("serial") + col("shift")).cast("string")),
    ).otherwise("")
    members_df = lines_df.filter(~col("opens")).join(
        _resolve_run_paths(lines_df, max_depth), ["split", "run"]
    )
    # Parsing is far more expensive than reading, so repartition for more parallelism than the file splits provide.
    repartitioned_df = members_df.repartition(
        spark.sparkContext.defaultParallelism, "serial"
    )
    return _build_scalar_rows(
        repartitioned_df, col("path"), concat(index_prefix, "text")
    )


def extract_document_scalars(members_df: DataFrame) -> DataFrame:
    """Return the rows `read_scalars` would produce for these members. List items must be keyed by their index."""
    path = aggregate("parent", lit(""), _append_json_pointer)
    name = when(col("in_list"), col("key").cast("bigint").cast("string")).otherwise(
        col("key")
    )
    return _build_scalar_rows(
        members_df.dropna(subset="json"), path, concat(_format_key_prefix(name), "json")
    )


def _build_scalar_rows(df: DataFrame, path: Column, member_json: Column) -> DataFrame:
    nodes_df = df.select(
        inline(_flatten_scalars(path, member_json)).alias("path", "text", "is_string")
    )
    text = col("text")
    is_string = col("is_string")
    is_text = is_string | text.isin("true", "false")
    return nodes_df.select(
        "path",
        when(is_text, text).alias("text_value"),
        when(~is_text, text.cast("double")).alias("number_value"),
    )
