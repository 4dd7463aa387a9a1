"""Tests for JSON import and export. All documents are synthetic, and some are deliberately corrupted."""

import json
import random
from datetime import date, datetime
from functools import partial
from itertools import repeat
from pathlib import Path

import pytest

from adfunnel.dataset import SECTIONS, Dataset
from adfunnel.documents import exporting, importing
from adfunnel.documents.json_file import MEMBER_SCHEMA, read_scalars, write_json
from adfunnel.documents.splitting import UnreadableDocument
from adfunnel.functions.frames import create_literal_table
from adfunnel.plans import archive
from adfunnel.queries import documents, funnels_sql, refreshes_sql, segments_sql
from tests.support import AS_OF, connect_duckdb, collect_sorted_rows, table

RUN_TIME_ISO = "2026-08-22T03:00:00+00:00"
RUN_TIME = datetime.fromisoformat(RUN_TIME_ISO)
EDGE_CASE_NAMES = [
    'a/b~c "quoted" \\',
    "line\nbreak\r ",
    "🌙",
    "",
    " ,leading",
    "ends with {",
    "}",
    "x" * 3_000,
]
CELL = {"dau": 9, "adview": 3, "lead": 2, "totalLead": 5}
TOTAL = {
    "distinct_ads": 1,
    "dau_w_lead": 0.5,
    "total_leads": 0,
    "total_lead_need": 1e21,
    "lead_gap": -2.5,
}
TOTAL |= {"dwl_gap": 0, "digital_leads": 3, "digital_pct": None}
LABELS = {
    "segment_full": None,
    "domain": "rental",
    "category_name": "Phòng",
    "region": "HN",
    "tier": "low",
}
LABELS |= {"is_focus_segment": True, "quadrant_demand_supply": None}
SEGMENT_DOCUMENT = {
    "week_ending": "2026-08-16",
    "generated_at": RUN_TIME_ISO,
    "segments": [LABELS | TOTAL],
    "grand_total": TOTAL,
}
SPEND = {name: {"lead": 1, "spend": 2**40} for name in EDGE_CASE_NAMES}
FUNNEL_DOCUMENTS = {
    "live": {
        "window_days": 30,
        "summary": {
            "pty": {"Display": CELL | {"save": 4}},
            "veh": {"Paid Search": CELL | {"save": 0}},
        },
        "campaigns": {
            "pty": [
                [name, "Display", 5, 4, 3, 2, 1]
                for name in [None, *EDGE_CASE_NAMES] * 2
            ],
            "veh": [],
        },
        "spend_last30": SPEND,
    },
    "monthly": {
        "current_month": "2026-08",
        "current_month_through": "2026-08-22",
        "monthly_summary": {
            month: {"pty": {"Display": CELL | {"save": 0}}}
            for month in ("2026-07", "2026-08")
        },
        "monthly_campaigns": {
            "2026-07": {"pty": []},
            "2026-08": {"pty": [[None, "Display", 4, 3, 2, 1]]},
        },
        "spend_by_month": {"2026-07": {}, "2026-08": SPEND},
    },
    "daily": {
        "history_start": "2026-01-01",
        "last_day": "2026-08-20",
        "daily_summary": {"2026-08-20": {"pty": {"Display": CELL}}},
        "spend_by_day": {"2026-08-21": SPEND},
    },
}
EXPORTS = {
    "live": exporting.export_live,
    "monthly": partial(exporting.export_monthly, through=AS_OF),
    "daily": partial(exporting.export_daily, as_of=AS_OF),
}


def make_snapshots_df(spark, kind, *bodies):
    texts = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return table(
        spark,
        "stored_snapshots",
        [(snapshot_id, kind, text) for snapshot_id, text in enumerate(texts)],
    )


def import_document(spark, kind, body) -> Dataset:
    return archive.latest_dataset(make_snapshots_df(spark, kind, body), kind)


def expected_scalars(node, path="") -> dict:
    """Flatten a parsed document into the expected `read_scalars` output, keyed by JSON Pointer."""
    if isinstance(node, dict | list):
        members = node.items() if isinstance(node, dict) else enumerate(node)
        child_scalars = (
            expected_scalars(
                value, f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}"
            )
            for key, value in members
        )
        return {
            pointer: value
            for scalars in child_scalars
            for pointer, value in scalars.items()
        }
    if isinstance(node, bool):
        return {path: (json.dumps(node), None)}
    return {path: (node, None) if isinstance(node, str) else (None, node)}


def collect_scalars(df) -> dict:
    rows = df.collect()
    assert len({row.path for row in rows}) == len(rows)
    return {row.path: (row.text_value, row.number_value) for row in rows}


def test_only_complete_json_objects_matching_schema_are_readable(spark):
    readable = ["{}", ' {\n"other": [1, {"a": null}], "summary": null}\n']
    readable += ['{"campaigns": {"a": null, "b": [null, []]}}']
    readable += [
        '{"campaigns": {"a": [[null, "x", 1, null, 3, 4, 5, "extra"]]}}',
        '{"malformed": 1}',
    ]
    unreadable = [
        None,
        "",
        " ",
        "null",
        "[]",
        "[{}]",
        "3",
        '"text"',
        "{",
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        "{'a': 1}",
    ]
    unreadable += [
        '{"summary": []}',
        '{"summary": {"a": {"b": {"dau": "1"}}}}',
        '{"generated_at": 5}',
        '{"x": NaN}',
    ]
    unreadable += [
        '{"spend_last30": {"a": {"spend": 1.5}}}',
        '{"window_days": true}',
        '{"summary": {"a": 1}}',
    ]
    unreadable += [
        '{"campaigns": {"a": null, "b": [[1, "x"]]}}',
        '{"campaigns": {"a": [null, ["x", "y", "3"]]}}',
    ]
    readable += [
        '{"spend_last30":{"a":{"spend":"x"},"a":{"spend":1}}}',
        '{"summary": 5, "summary": {}}',
    ]
    unreadable += [
        '{}],"x":[1',
        '{}],"complete":true} junk',
        '{"campaigns":{"pty":[["x","Display",{"a":1,"a":2}]]}}',
    ]
    unreadable += [
        '{"summary": "{}"}',
        '{"window_days": 9223372036854775808}',
        '{"summary": {}, "summary": 5}',
    ]
    parsed_df = importing.parse_documents(
        make_snapshots_df(spark, "live", *readable, *unreadable), "live"
    )
    readable_flags = [
        is_readable
        for _, is_readable in collect_sorted_rows(parsed_df, "snapshot_id", "readable")
    ]
    expected = dict.fromkeys(readable, True) | dict.fromkeys(unreadable, False)
    assert dict(zip(expected, readable_flags, strict=True)) == expected


@pytest.mark.parametrize(
    ("kind", "body"),
    [
        (
            "monthly",
            {
                "monthly_campaigns": {
                    "2025-01": None,
                    "2025-02": {"pty": [["x", "y", 1.5]]},
                }
            },
        ),
        ("daily", {"last_day": 20250101}),
        ("segment", {"pty": {"segments": [{"tier": 3}]}}),
        ("segment", {"pty": {"grand_total": {"lead_gap": "3"}}}),
    ],
)
def test_type_mismatch_makes_document_unreadable(spark, kind, body):
    assert importing.get_latest_document(
        make_snapshots_df(spark, kind, body), kind
    ).isEmpty()


def fits(value, layout) -> bool:
    """Check parsed JSON against the schema in `layout`, where "*" matches any key and a tuple is a positional array."""
    if value is None:
        return True
    if isinstance(layout, dict):
        fields = isinstance(value, dict) and [
            (value[k], layout.get(k, layout.get("*"))) for k in value
        ]
        return fields is not False and all(
            fits(item, field_layout) for item, field_layout in fields if field_layout
        )
    if isinstance(layout, list | tuple):
        element_layouts = repeat(layout[0]) if isinstance(layout, list) else layout
        return isinstance(value, list) and all(map(fits, value, element_layouts))
    return type(value) is layout


def corrupt_json(node, rng: random.Random):
    if rng.random() < 0.02:
        return rng.choice(
            [None, 7, 1.5, "7", "", True, [], {}, [[]], [1], {"x": 1}, {"x": {}}]
        )
    if isinstance(node, dict):
        return {key: corrupt_json(value, rng) for key, value in node.items()}
    return (
        [corrupt_json(item, rng) for item in node] if isinstance(node, list) else node
    )


def dumps_with_duplicate_keys(node, rng: random.Random) -> str:
    """Serialize to JSON, duplicating some keys with a random value before or after the original."""
    if not isinstance(node, dict):
        return json.dumps(node)
    members = [
        (key, dumps_with_duplicate_keys(value, rng)) for key, value in node.items()
    ]
    for key in (key for key in node if rng.random() < 0.03):
        members.insert(
            rng.randrange(len(members) + 1),
            (key, rng.choice(["7", '"7"', "null", "[]", '{"a":1,"a":[]}'])),
        )
    return "{" + ",".join(f"{json.dumps(key)}:{text}" for key, text in members) + "}"


def loaded(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_validation_of_fuzzed_documents_matches_reference_type_check(spark):
    layout = dict.fromkeys(["current_month", "current_month_through"], str)
    layout["monthly_summary"] = {"*": {"*": {"*": dict.fromkeys([*CELL, "save"], int)}}}
    layout["monthly_campaigns"] = {"*": {"*": [(str, str, int, int, int, int)]}}
    layout["spend_by_month"] = {"*": {"*": {"lead": int, "spend": int}}}
    rng = random.Random(4)
    valid_document = FUNNEL_DOCUMENTS["monthly"]
    texts = [json.dumps(corrupt_json(valid_document, rng)) for _ in range(600)]
    texts += [json.dumps(valid_document)[:length] for length in range(600)]
    texts += [dumps_with_duplicate_keys(valid_document, rng) for _ in range(300)]
    texts += [
        "{}" + "".join(rng.choices([*' \n]},:["1', '"x"'], k=rng.randrange(1, 6)))
        for _ in range(300)
    ]
    parsed_df = importing.parse_documents(
        make_snapshots_df(spark, "monthly", *texts), "monthly"
    )
    expected = [body is not None and fits(body, layout) for body in map(loaded, texts)]
    assert collect_sorted_rows(parsed_df, "snapshot_id", "readable") == list(
        enumerate(expected)
    )
    rows = collect_sorted_rows(
        importing.flatten_dataset(parsed_df, "monthly").stacked()
    )
    assert all(expected[snapshot_id] for snapshot_id, *_ in rows)

    periods_df, unreadable_df = importing.parse_periods(
        make_snapshots_df(spark, "monthly", *texts), "monthly"
    )
    assert collect_sorted_rows(unreadable_df) == [
        (snapshot_id,)
        for snapshot_id, is_readable in enumerate(expected)
        if not is_readable
    ]
    assert (
        collect_sorted_rows(importing.flatten_dataset(periods_df, "monthly").stacked())
        == rows
    )


def test_duplicate_keys_keep_last_value_at_every_nesting_level(spark):
    body = """{"summary": {"pty": {"Display": {"dau": 1}},
                           "veh": {"Display": {"dau": 2}, "Display": {"dau": 3, "dau": 4}},
                           "pty": {}},
               "spend_last30": {"x": {"spend": 1}},
               "spend_last30": {"null": {"spend": 5, "lead": 5}, "y": null, "null": {"spend": 6}},
               "campaigns": {"pty": [["old"]], "pty": [["same", "Display", 7], ["same"], [null]]}}"""
    dataset = import_document(spark, "live", body)
    assert collect_sorted_rows(dataset.summary, "vertical", "users") == [("veh", 4)]
    assert collect_sorted_rows(dataset.spend) == [("null", None, 6), ("y", None, None)]
    campaigns = collect_sorted_rows(dataset.campaigns, "rank", "campaign", "users")
    assert campaigns == [(1, "same", 7), (2, "same", None), (3, None, None)]


def test_invalid_dates_are_dropped_but_reported(spark):
    days = {
        key: {"pty": {"Display": CELL}}
        for key in ("2025-12-01", "2025-02-30", "2025-1-1", "2025-12-02 x")
    }
    body = {"daily_summary": days | {"2025-12-03": {}}, "last_day": "2025-12-04"}
    assert collect_sorted_rows(
        import_document(spark, "daily", body).summary, "date"
    ) == [(date(2025, 12, 1),)]
    assert collect_sorted_rows(
        importing.report_documents(make_snapshots_df(spark, "daily", body, {}, "{"))
    ) == [
        (0, "daily", True, 36, 5, "2025-02-30", "2025-12-03", False),
        (1, "daily", True, 0, 0, None, None, None),
        (2, "daily", False, None, None, None, None, None),
    ]


def test_import_reports_unreadable_documents_and_continues(spark, store, caplog):
    tables = archive.import_archive(
        store,
        make_snapshots_df(spark, "live", "{", {"spend_last30": {"x": {}}}),
        "live",
    )
    assert collect_sorted_rows(tables["unreadable"]) == [(0,)] and collect_sorted_rows(
        tables["spend"]
    ) == [(1, "x", None, None)]
    assert "1 live documents are unreadable" in caplog.text


def test_json_round_trips_as_single_file_across_many_partitions(
    spark, tmp_path, many_partitions
):
    expected = {
        "top": None,
        "empty": {"list": [], "object": {}},
        "names": {name: {"v": name} for name in EDGE_CASE_NAMES},
    }
    expected["lists"] = {
        name: {"items": [[n, n / 8, n % 2 == 0] for n in range(150)]}
        for name in EDGE_CASE_NAMES[:3]
    }
    expected["a"] = {"b": {"c": {"d": {"e": {"f": 1}}}}}
    members = [([], False, "top", "null"), (list("abcde"), False, "f", "1")]
    members += [
        (["empty", name], name == "list", None, None) for name in expected["empty"]
    ]
    members += [
        (["names"], False, name, json.dumps(value))
        for name, value in expected["names"].items()
    ]
    members += [
        (["lists", name, "items"], True, f"{n:03d}", json.dumps(item))
        for name, entry in expected["lists"].items()
        for n, item in enumerate(entry["items"])
    ]
    path = tmp_path / "document.json"
    path.write_text("an older file")
    write_json(create_literal_table(spark, members, MEMBER_SCHEMA), str(path))
    assert json.loads(path.read_bytes()) == expected
    assert collect_scalars(read_scalars(spark, str(path))) == expected_scalars(expected)
    assert list(tmp_path.iterdir()) == [path]


@pytest.mark.parametrize("kind", FUNNEL_DOCUMENTS)
def test_import_export_round_trip_preserves_document_and_integer_types(
    spark, tmp_path, kind
):
    document = {"generated_at": RUN_TIME_ISO, **FUNNEL_DOCUMENTS[kind]}
    path = tmp_path / "out.json"
    EXPORTS[kind](import_document(spark, kind, document), str(path), RUN_TIME)
    assert json.loads(path.read_bytes(), parse_float=pytest.fail) == document


def test_null_campaign_is_exported_under_null_key_unless_name_collides(spark, tmp_path):
    rows = [
        (date(2026, 1, 1), None, 1, 1),
        (date(2026, 1, 2), None, 2, 9),
        (date(2026, 1, 2), "null", 3, 3),
    ]
    spend_df = create_literal_table(
        spark, rows, "date date, campaign string, spend_leads long, spend long"
    )
    EXPORTS["daily"](
        import_document(spark, "daily", {})._replace(spend=spend_df),
        str(tmp_path / "out.json"),
        RUN_TIME,
    )
    document = json.loads((tmp_path / "out.json").read_bytes())
    assert [day["null"]["spend"] for day in document["spend_by_day"].values()] == [1, 3]
    assert (document["daily_summary"], document["last_day"]) == ({}, "2026-08-22")


def export_segment_document(spark, path: Path) -> None:
    parsed_df = importing.parse_documents(
        make_snapshots_df(spark, "segment", {"pty": SEGMENT_DOCUMENT}), "segment"
    )
    exporting.export_segments(
        *importing.flatten_segments(parsed_df), str(path), RUN_TIME
    )


def test_segment_export_replaces_its_vertical_and_preserves_others(spark, tmp_path):
    path = tmp_path / "segment.json"
    other_vertical = SEGMENT_DOCUMENT | {"note": ["kept as it is 🌙"]}
    other_entries = {
        "veh": other_vertical,
        "text": '{"not": "an object"}',
        "digits": "12",
        "nothing": None,
    }
    other_entries["deep"] = {"segments": [{"tags": ["a", [[[{"b": [1, {}]}]]]]}]}
    path.write_text(json.dumps({"pty": {"stale": 1}, **other_entries}, indent=2))
    for _ in range(2):
        export_segment_document(spark, path)
        assert json.loads(path.read_bytes()) == {
            "pty": SEGMENT_DOCUMENT,
            **other_entries,
        }
    assert collect_scalars(read_scalars(spark, str(path))) == expected_scalars(
        {"pty": SEGMENT_DOCUMENT, **other_entries}
    )


def test_segment_export_does_not_overwrite_unreadable_file(spark, tmp_path):
    path = tmp_path / "segment.json"
    path.write_text('{"veh": {')
    with pytest.raises(UnreadableDocument, match="brackets"):
        export_segment_document(spark, path)
    assert path.read_text() == '{"veh": {'


def expected_sections(
    source_dir, section_names, summary_sql, campaigns_sql, spend_sql, period_column=None
) -> dict:
    """Build the expected nested summary, campaign and spend sections from the reference SQL results."""
    sections = {name: {} for name in section_names}
    field_to_column = {
        "dau": "users",
        "save": "save_users",
        "adview": "adview_users",
        "lead": "lead_users",
    }
    field_to_column["totalLead"] = "total_leads"

    def iter_section_rows(name, sql):
        cursor = connect_duckdb(source_dir).execute(sql)
        for values in cursor.fetchall():
            row = dict(zip((column[0] for column in cursor.description), values))
            measures = {
                field: row[column]
                for field, column in field_to_column.items()
                if column in row
            }
            yield (
                sections[name].setdefault(str(row[period_column]), {})
                if period_column
                else sections[name]
            ), row, measures

    for node, row, measures in iter_section_rows(section_names[0], summary_sql):
        node.setdefault(row["vertical"], {})[row["channel"]] = measures
    for node, row, measures in (
        iter_section_rows(section_names[1], f"{campaigns_sql} ORDER BY rank")
        if campaigns_sql
        else ()
    ):
        node.setdefault(row["vertical"], []).append(
            [row["campaign"], row["channel"], *measures.values()]
        )
    for node, row, _ in iter_section_rows(
        section_names[2], f"{spend_sql} ORDER BY campaign NULLS FIRST"
    ):
        key = "null" if row["campaign"] is None else row["campaign"]
        node[key] = {"lead": row["spend_leads"], "spend": row["spend"]}
    return sections


def test_live_export_matches_rolling_dataset(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    section_queries = [
        f"FROM ({refreshes_sql.REFRESHED_LIVE}) WHERE section = '{name}'"
        for name in SECTIONS
    ]
    expected = expected_sections(
        source_dir, ["summary", "campaigns", "spend_last30"], *section_queries
    )
    expected |= {"generated_at": RUN_TIME_ISO, "window_days": 30}
    assert collect_scalars(
        documents.export_live_snapshot(spark, str(source_dir))
    ) == expected_scalars(expected)


def test_monthly_export_matches_monthly_history(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    summary_sql = f"SELECT *, 0 AS save_users FROM ({funnels_sql.MONTHLY_FUNNEL})"
    section_queries = (
        summary_sql,
        funnels_sql.MONTHLY_CAMPAIGN_FUNNEL,
        funnels_sql.MONTHLY_SPEND,
    )
    expected = expected_sections(
        source_dir,
        ["monthly_summary", "monthly_campaigns", "spend_by_month"],
        *section_queries,
        "month",
    )
    expected |= {
        "generated_at": RUN_TIME_ISO,
        "current_month": "2026-08",
        "current_month_through": "2026-08-22",
    }
    assert collect_scalars(
        documents.export_monthly_snapshot(spark, str(source_dir))
    ) == expected_scalars(expected)


def test_daily_export_matches_daily_history(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    section_queries = funnels_sql.DAILY_FUNNEL, None, funnels_sql.DAILY_SPEND
    expected = expected_sections(
        source_dir, ["daily_summary", None, "spend_by_day"], *section_queries, "date"
    )
    expected |= {
        "generated_at": RUN_TIME_ISO,
        "history_start": "2026-01-01",
        "last_day": max(expected["daily_summary"]),
    }
    assert collect_scalars(
        documents.export_daily_snapshot(spark, str(source_dir))
    ) == expected_scalars(expected)


def test_segment_export_contains_weekly_rows_in_rank_order(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    label_columns = "segment, domain, category_name, region, tier, is_focus, quadrant"
    measure_columns = "distinct_ads, lead_users, total_leads, lead_need, lead_deficit, {}, paid_leads, paid_share"
    rows_sql = f"SELECT {label_columns}, {measure_columns.format('extra_users_needed')} FROM ({segments_sql.SEGMENT_DEMAND}) ORDER BY rank"
    total_sql = (
        f"SELECT {measure_columns.format(0)} FROM ({segments_sql.SEGMENT_TOTAL})"
    )
    expected = SEGMENT_DOCUMENT | {
        "segments": [
            dict(zip(LABELS | TOTAL, row))
            for row in connect_duckdb(source_dir).execute(rows_sql).fetchall()
        ],
        "grand_total": dict(
            zip(TOTAL, connect_duckdb(source_dir).execute(total_sql).fetchone())
        ),
    }
    assert collect_scalars(
        documents.export_segment_snapshot(spark, str(source_dir))
    ) == expected_scalars({"pty": expected})
