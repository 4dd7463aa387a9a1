"""Column expressions for serializing and parsing JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    concat_ws,
    from_json,
    greatest,
    length,
    lit,
    map_entries,
    map_values,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
    zip_with,
)

# No JSON value other than a marked string begins with this character.
STRING_MARKER = "_"
_STRING_LITERAL_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'


def json_scalar(value: Column | str) -> Column:
    """Serialize a string, number, date or null as JSON."""
    array_json = to_json(array(value))
    return substr(array_json, lit(2), length(array_json) - 2)


def to_json_array(*values: Column | str) -> Column:
    """Serialize values, which may have different types, as a JSON list."""
    return concat(lit("["), concat_ws(",", *map(json_scalar, values)), lit("]"))


def mark_strings(json: Column) -> Column:
    """Prefix every string and key with `STRING_MARKER`, so strings stay identifiable when Spark reads values as text."""
    return regexp_replace(json, _STRING_LITERAL_PATTERN, f'"{STRING_MARKER}$1')


def nesting_depth(json: Column) -> Column:
    """Return the maximum nesting depth of objects and lists, ignoring brackets inside strings."""

    def update_depth(state: Column, bracket: Column) -> Column:
        depth = state[0] + when(bracket.isin("{", "["), 1).otherwise(-1)
        return array(depth, greatest(depth, state[1]))

    brackets = regexp_extract_all(
        regexp_replace(json, _STRING_LITERAL_PATTERN, ""), lit(r"[{}\[\]]"), 0
    )
    return aggregate(brackets, lit([0, 0]), update_depth, lambda state: state[1])


def _build_node(key: Column, text: Column, marked_text: Column) -> Column:
    is_string = marked_text.startswith(STRING_MARKER).eqNullSafe(True)
    return struct(
        key.cast("string").alias("key"),
        text.alias("text"),
        is_string.alias("is_string"),
    )


def parse_object_nodes(json: Column) -> Column:
    """Parse an object's members into structs of `key`, `text` and `is_string`. Fails on malformed JSON.

    `text` is the unescaped value for a string, null for a JSON null, and the JSON text for any other value. For
    duplicate keys, the last one wins.
    """
    text_map, marked_map = (
        from_json(source, "map<string, string>", {"mode": "FAILFAST"})
        for source in (json, mark_strings(json))
    )
    nodes = zip_with(
        map_entries(text_map),
        map_values(marked_map),
        lambda entry, marked_text: _build_node(
            entry["key"], entry["value"], marked_text
        ),
    )
    return transform(array(nodes), _deduplicate_keys)[0]


def _deduplicate_keys(nodes: Column) -> Column:
    keys, size = nodes["key"], array_size(nodes)
    deduplicated = F.filter(
        nodes, lambda node, i: ~array_contains(F.slice(keys, i + 2, size), node["key"])
    )
    return when(array_size(array_distinct(keys)) < size, deduplicated).otherwise(nodes)


def node_to_json(node: Column) -> Column:
    """Serialize a node's value as JSON."""
    return when(node["is_string"], json_scalar(node["text"])).otherwise(
        coalesce(node["text"], lit("null"))
    )


def parse_list_nodes(json: Column) -> Column:
    """Parse a list's items into the same structs as `parse_object_nodes`, keyed by their 0-based index."""
    texts, marked_texts = (
        from_json(source, "array<string>") for source in (json, mark_strings(json))
    )
    items = zip_with(
        texts, marked_texts, lambda text, marked_text: array(text, marked_text)
    )
    return transform(items, lambda item, index: _build_node(index, item[0], item[1]))
