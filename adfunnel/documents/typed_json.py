"""Strict, typed JSON parsing using only built-in Spark functions.

Spark's schema-based parser coerces any value to a string, ignores content after the first value, and fails on a type
mismatch even if a later duplicate key overrides it. Documents are therefore parsed one level at a time, with every
member read as text. Strings are prefixed with a marker first, to distinguish "1" from the number 1 at any level.

A layout is either a scalar SQL type name or one of the four container classes below. Each container generates two SQL
expressions over a node's text: a type check (`fits`) and a typed conversion (`value`). Null matches every layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    sha2,
    transform,
    when,
)

from adfunnel.functions.json_text import STRING_MARKER, mark_strings

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SCALAR_TYPE_CHECKS = {
    "string": f"startswith({{0}}, '{STRING_MARKER}')",
    "bigint": "{0} RLIKE '^-?[0-9]+$' AND try_cast({0} AS bigint) IS NOT NULL",
    "double": "{0} RLIKE '^-?[0-9]'",
    "boolean": "{0} IN ('true', 'false')",
}


@dataclass(frozen=True)
class ArrayLayout:
    """A variable-length JSON list, parsed as an array."""

    item: Layout
    opening = "["

    def fits(self, node: str) -> str:
        return f"forall(from_json({node}, 'array<string>'), item -> {_type_check_sql('item', self.item)})"

    def value(self, node: str) -> str:
        return f"transform(from_json({node}, 'array<string>'), item -> {_cast_sql('item', self.item)})"


@dataclass(frozen=True)
class MapLayout:
    """A JSON object with arbitrary keys, parsed as a map."""

    member: Layout
    opening = "{"

    def fits(self, node: str) -> str:
        return f"forall({self.members(node)}, member -> {_type_check_sql('member.text', self.member)})"

    def value(self, node: str) -> str:
        entry = f"struct({_cast_sql('member.key', 'string')}, {_cast_sql('member.text', self.member)})"
        return f"map_from_entries(transform({self.members(node)}, member -> {entry}))"

    @staticmethod
    def members(node: str) -> str:
        """Return SQL for the object's entries, deduplicated by key.

        `from_json` retains duplicate keys, so entries are sorted by key and position and the last per key is kept.
        """
        entries = f"map_entries(from_json({node}, 'map<string, string>'))"
        indexed_entries = f"transform({entries}, (entry, at) -> named_struct('key', entry.key, 'at', at, 'text', entry.value))"
        last_per_key = (
            "filter(sorted, (it, at) -> !(it.key <=> get(sorted, at + 1).key))"
        )
        return _let_sql("sorted", f"sort_array({indexed_entries})", last_per_key)


@dataclass(frozen=True)
class StructLayout:
    """A JSON object with known keys, parsed as a struct. Unknown keys are ignored."""

    members: Mapping[str, Layout]
    opening = "{"

    def fits(self, node: str) -> str:
        checks = (
            _type_check_sql(self._member(name), layout)
            for name, layout in self.members.items()
        )
        return _let_sql("parts", self._parts(node), " AND ".join(checks))

    def value(self, node: str) -> str:
        fields = (
            f"'{name}', {_cast_sql(self._member(name), layout)}"
            for name, layout in self.members.items()
        )
        return _let_sql(
            "parts",
            self._parts(node),
            f"if(parts IS NULL, NULL, named_struct({', '.join(fields)}))",
        )

    def divided(self, node: str) -> str:
        """Return SQL that splits `node` into single-member nodes of this layout, one per key for `MapLayout` members.

        If `node` matches the layout, so does every resulting node.
        """

        def split_member(name: str, layout: Layout) -> str:
            member = self._member(name)
            marked_key = f"'{STRING_MARKER}{name}'"
            unsplit = f"array({_json_object_sql(marked_key, member)})"
            if not isinstance(layout, MapLayout):
                return unsplit
            per_key = f"transform({layout.members(member)}, it -> {_json_object_sql(marked_key, _json_object_sql('it.key', 'it.text'))})"
            return f"if(startswith({member}, '{{'), {per_key}, {unsplit})"

        nodes = _let_sql(
            "parts",
            self._parts(node),
            f"concat({', '.join(starmap(split_member, self.members.items()))})",
        )
        return f"if(startswith({node}, '{{'), {nodes}, array({node}))"

    def _parts(self, node: str) -> str:
        return f"from_json({node}, '{', '.join(f'{STRING_MARKER}{name} string' for name in self.members)}')"

    def _member(self, name: str) -> str:
        return f"parts.{STRING_MARKER}{name}"


class TupleLayout(StructLayout):
    """A JSON list of positional fields, parsed as a struct. Extra trailing items are ignored."""

    opening = "["

    def _parts(self, node: str) -> str:
        return f"from_json({node}, 'array<string>')"

    def _member(self, name: str) -> str:
        return f"get(parts, {list(self.members).index(name)})"


Layout = str | ArrayLayout | MapLayout | StructLayout


def parse_single_value(body: Column) -> Column:
    """Parse `body` into a node for `fits` and `cast_to_layout`, or null unless it is exactly one valid JSON value.

    The body is parsed as the first item of a list whose second item is a sentinel: the body's own hash. A body cannot
    contain its own hash, so it cannot close the list early to hide trailing content.
    """
    sentinel = sha2(body, 256)
    envelope = concat(lit("["), mark_strings(body), lit(',"'), sentinel, lit('"]'))
    parsed = array(from_json(envelope, "array<string>", _STRICT_JSON_OPTIONS))
    return transform(
        parsed, lambda items: when(get(items, 1) == sentinel, get(items, 0))
    )[0]


def fits(node: str, layout: Layout) -> Column:
    """Check whether the column named `node` matches the layout's types. For duplicate keys, only the last counts."""
    return expr(_type_check_sql(node, layout))


def cast_to_layout(node: str, layout: Layout) -> Column:
    """Convert a node to the layout's Spark type. The node must pass the `fits` check."""
    return expr(_cast_sql(node, layout))


def _type_check_sql(node: str, layout: Layout) -> str:
    if isinstance(layout, str):
        return f"({node} IS NULL OR {_SCALAR_TYPE_CHECKS[layout].format(node)})"
    return f"({node} IS NULL OR startswith({node}, '{layout.opening}') AND {layout.fits(node)})"


def _cast_sql(node: str, layout: Layout) -> str:
    if layout == "string":
        return f"substr({node}, 2)"
    return (
        f"try_cast({node} AS {layout})"
        if isinstance(layout, str)
        else layout.value(node)
    )


def _to_json_sql(node: str) -> str:
    """Return SQL that serializes a node back to JSON. Only strings need to be quoted again."""
    quoted = _let_sql(
        "listed", "to_json(array(text))", "substr(listed, 2, length(listed) - 2)"
    )
    return _let_sql(
        "text",
        node,
        f"if(startswith(text, '{STRING_MARKER}'), {quoted}, coalesce(text, 'null'))",
    )


def _json_object_sql(key: str, node: str) -> str:
    return f"concat('{{', {_to_json_sql(key)}, ':', {_to_json_sql(node)}, '}}')"


def _let_sql(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
