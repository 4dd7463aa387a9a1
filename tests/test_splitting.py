"""Tests for reading a single JSON file in splits. All documents are synthetic, and many are deliberately corrupted."""

import json
import random
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from adfunnel.documents import importing
from adfunnel.documents.json_file import extract_document_scalars
from adfunnel.documents.splitting import UnreadableDocument
from adfunnel.functions.dates import DateRange
from adfunnel.session import run_concurrently
from tests.support import collect_sorted_rows
from tests.test_documents import (
    CELL,
    FUNNEL_DOCUMENTS,
    EDGE_CASE_NAMES,
    make_snapshots_df,
    collect_scalars,
    corrupt_json,
    import_document,
    expected_scalars,
    dumps_with_duplicate_keys,
)

TRICKY_NAMES = [*EDGE_CASE_NAMES[:-1], ",", '",', '\\",\\', "},{", ":[", ",,"]
JSON_BODIES = [
    *(
        "{}",
        ' {\n"x" : [ 1 , {"a": [2,3]} ] ,\r\n\t"y": [], "z": { }, "w": "a,]\\\\"}\n',
        '{"x":[1,2],"x":{"a":3}}',
    ),
    *(
        '{"spend_by_month":5,"spend_by_month":{"a":{},"b":null}}',
        '{"spend_by_month":{"a":5,"b":{},"\\u0061":{}}}',
    ),
    *(
        '{"spend_by_month":{},"spend_by_month":5}',
        '{"spend_by_month":{"a":{},"a":5}}',
        '{"spend_by_month":[1,2]}',
    ),
    *(
        "",
        " ",
        "null",
        "[1,2]",
        "{},",
        ",{}",
        "{},{}",
        "﻿{}",
        '{"a":1,}',
        '{,"a":1}',
        '{"a":1,,"b":2}',
        '{"a":",}',
    ),
    *(
        '{"a":{"b":1,}}',
        '{"a":[,1]}',
        '{"a":[1,2}}',
        '{"a":{"b":1,2}}',
        '{"a":{"b":x},"a":1}',
        '{"a":1}},{{"b":2}',
    ),
]


def reassemble_document(members: list) -> dict:
    document = {}
    for parent, in_list, key, text in sorted(
        members, key=lambda member: member.key or ""
    ):
        node = (
            document.setdefault(parent[0], [] if in_list else {})
            if parent
            else document
        )
        if text is not None and in_list:
            node.append(json.loads(text))
        elif text is not None:
            assert key not in node
            node[key] = json.loads(text)
    return document


def test_split_read_matches_whole_document_validation_and_preserves_values(
    spark, tmp_path
):
    def round_trip(index: int, body: str) -> dict | None:
        path = tmp_path / f"{index}.json"
        path.write_bytes(body.encode())
        try:
            return reassemble_document(
                importing.read_document(spark, str(path), "monthly").members.collect()
            )
        except UnreadableDocument:
            return None

    rng = random.Random(1)
    document = FUNNEL_DOCUMENTS["monthly"]
    bodies = [
        *JSON_BODIES,
        *(
            dumps_with_duplicate_keys(corrupt_json(document, rng), rng)
            for _ in range(4)
        ),
        json.dumps(document)[:300],
    ]
    parse_results = collect_sorted_rows(
        importing.parse_documents(
            make_snapshots_df(spark, "monthly", *bodies), "monthly"
        ).drop("document")
    )
    expected = {
        body: json.loads(body) if readable else None
        for body, (_, readable) in zip(bodies, parse_results)
    }
    assert (
        dict(
            zip(
                bodies,
                run_concurrently(
                    spark, [partial(round_trip, *case) for case in enumerate(bodies)]
                ),
            )
        )
        == expected
    )
    assert [readable for _, readable in parse_results[: len(JSON_BODIES)]] == [
        True
    ] * 5 + [False] * (len(JSON_BODIES) - 5)


@pytest.mark.parametrize("indent", [None, 1], ids=["one line", "indented"])
def test_large_daily_document_is_read_and_parsed_across_partitions(
    spark, tmp_path, many_partitions, indent
):
    days = [day.isoformat() for day in DateRange(date(2025, 1, 1), date(2025, 2, 9))]
    document = {
        "daily_summary": {
            day: {"pty": {"Display": CELL | {"dau": index}}}
            for index, day in enumerate(days)
        },
        "note": ["longer than a split, " * 200, {"a/b": [None, True]}, [], 1.5],
        "spend_by_day": {
            day: {name: {"spend": 1} for name in TRICKY_NAMES} for day in days
        },
    }
    path = tmp_path / "daily.json"
    path.write_bytes(json.dumps(document, indent=indent, ensure_ascii=False).encode())
    assert spark.read.text(str(path)).rdd.getNumPartitions() > 8

    parts_df, members_df = importing.read_document(spark, str(path), "daily")
    rows_per_partition = collect_sorted_rows(
        parts_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(rows_per_partition) >= 8 and rows_per_partition[-1][0] < len(days)
    assert reassemble_document(members_df.collect()) == document and collect_scalars(
        extract_document_scalars(members_df)
    ) == expected_scalars(document)
    expected_df = import_document(spark, "daily", document).stacked()
    assert collect_sorted_rows(
        importing.flatten_dataset(parts_df, "daily").stacked().drop("snapshot_id")
    ) == collect_sorted_rows(expected_df)
