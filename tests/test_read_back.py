"""Test that document parsing scales linearly with size, regardless of the number of entries in a member."""

import json
import time

from adfunnel.documents.json_file import MEMBER_SCHEMA, extract_document_scalars
from adfunnel.functions.frames import create_literal_table
from tests.support import collect_as_dict


def extract_scalars(spark, value):
    return extract_document_scalars(
        create_literal_table(
            spark, [([], False, "day", json.dumps(value))], MEMBER_SCHEMA
        )
    )


def test_day_with_many_campaigns_is_parsed_within_time_limit(spark):
    spend = {f"c{n}": {"lead": n, "spend": 2 * n} for n in range(20_000)}
    start_time = time.monotonic()
    actual = collect_as_dict(extract_scalars(spark, spend), "path", "number_value")
    assert time.monotonic() - start_time < 90
    assert actual == {
        f"/day/{campaign}/{key}": value
        for campaign, metrics in spend.items()
        for key, value in metrics.items()
    }


def test_brackets_in_strings_do_not_affect_nesting_depth(spark):
    value = {'"}]': ["]]}}\\", {"}": [[[{"deep": "[{"}]]]}], "flat": {"a": "b"}}
    assert collect_as_dict(extract_scalars(spark, value), "path", "text_value") == {
        '/day/"}]/0': "]]}}\\",
        '/day/"}]/1/}/0/0/0/deep': "[{",
        "/day/flat/a": "b",
    }
