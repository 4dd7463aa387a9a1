"""How a job ended, and the row-count gate that the refresh jobs share."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from adfunnel.dataset import Dataset
from adfunnel.functions.frames import union_with_label
from adfunnel.operators.quality import FAILED, WRITTEN

log = logging.getLogger(__name__)


class Outcome(NamedTuple):
    """A job's `status` ("written", "skipped" or "failed") and the reason for it."""

    status: str
    reason: str


def get_tables_to_validate(counted: Dataset) -> dict[str, DataFrame]:
    """A dataset's parts under the names that the minimums use."""
    return {
        "funnel": counted.summary,
        "campaigns": counted.campaigns,
        "spend": counted.spend,
    }


def check_min_counts(counts: Mapping[str, int], minimums: Mapping[str, int]) -> Outcome:
    """Fail unless every count reaches its minimum. Either way the reason lists all of them."""
    found = {name: counts.get(name, 0) for name in minimums}
    listing = ", ".join(
        f"{name} {found[name]} (needs {least})" for name, least in minimums.items()
    )
    if all(found[name] >= least for name, least in minimums.items()):
        return Outcome(WRITTEN, f"enough rows: {listing}")
    log.warning("A thin result was not stored: %s", listing)
    return Outcome(FAILED, f"too few rows: {listing}")


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """The number of rows in each table, counted in one action."""
    names = union_with_label(
        "name", **{name: rows.select() for name, rows in tables.items()}
    )
    return dict.fromkeys(tables, 0) | dict(names.groupBy("name").count().collect())


def check_table_sizes(
    tables: Mapping[str, DataFrame], minimums: Mapping[str, int]
) -> Outcome:
    """`gate_counts` on the sizes of the tables."""
    return check_min_counts(count_table_rows(tables), minimums)
