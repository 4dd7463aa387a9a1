"""Test helpers for building synthetic input rows and comparing results."""

import math
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.frames import create_literal_table
from adfunnel.session import session_builder
from adfunnel.sources.schemas import SCHEMAS
from adfunnel.sources.warehouse import Sources

AS_OF = date(2026, 8, 22)
DAY = date(2026, 8, 12)
CATEGORIES = [
    (1010, "pty"),
    (1020, "pty"),
    (2010, "veh"),
    (3010, "gds"),
    (6010, "jobs"),
    (7010, "pets"),
    (9010, None),
]


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a local session with a non-UTC time zone and ASCII default charset to expose any reliance on either."""
    spark = (
        session_builder("adfunnel-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-Dfile.encoding=US-ASCII")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def utc_timestamp(day: date, hours: float = 0) -> datetime:
    """Return the timestamp `hours` after midnight UTC on `day`."""
    return datetime.combine(day, time(), UTC) + timedelta(hours=hours)


def touch(category="1010", adviews=0, leads=0, saves=0):
    return {
        "category_id": category,
        "adview_count": adviews,
        "lead_count": leads,
        "save_count": saves,
    }


def visit(
    client="c",
    *touches,
    day=DAY,
    number=1,
    channel="Display",
    campaign="spring",
    bot=False,
    loaded=None,
):
    """Build a visit row. By default, it has one property-category touch and is loaded at 01:00 UTC the next day."""
    return (
        day,
        client,
        number,
        channel,
        campaign,
        bot,
        list(touches or [touch()]),
        loaded or utc_timestamp(day, 25),
    )


def lead_row(client="c", ad=1, day=DAY, number=1, category=1010, loaded=None):
    return (day, client, number, ad, category, loaded or utc_timestamp(day, 25))


def spend_row(amount, campaign="spring", day=DAY, leads=1, loaded=None):
    return (
        day,
        campaign,
        leads,
        None if amount is None else Decimal(str(amount)),
        loaded or utc_timestamp(day, 25),
    )


def ad_row(
    ad_id,
    price=50.0,
    year=2024,
    category=1010,
    city="Đà Nẵng",
    ad_type="sell",
    city_id=1,
    approved=None,
):
    return (
        ad_id,
        category,
        city_id,
        city,
        ad_type,
        price,
        approved or (year and utc_timestamp(date(year, 6, 1))),
    )


def week_row(
    segment, week=date(2026, 8, 16), leads=10, deficit=1.0, need=2.0, extra=1.0
):
    return (
        week,
        segment,
        "rental",
        "Rooms",
        "HN",
        "low",
        False,
        3,
        1.25,
        leads,
        need,
        deficit,
        extra,
        "balanced",
    )


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_literal_table(spark, rows, SCHEMAS[name])


def create_sources(spark: SparkSession, **tables) -> Sources:
    """Create in-memory sources. Omitted tables are empty, except `categories`, which defaults to `CATEGORIES`."""
    tables = {"categories": CATEGORIES, **tables}
    return Sources(spark, "unused").overriding(
        **{name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    )


def write_sources(spark: SparkSession, folder: Path, **tables) -> str:
    """Write source tables as Parquet files under `folder`, with the same defaults as `create_sources`."""
    tables = {"categories": CATEGORIES, **tables}
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        parquet.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _row_sort_key(row):
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = df.select(key_column, value_column).collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def connect_duckdb(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet', can_have_nan = true)"
        )
    return connection


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    """Assert that `df` matches the DuckDB result of `sql` in column names, column order, rows and value types."""
    cursor = connect_duckdb(folder).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(cursor.fetchall(), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, wanted) -> bool:
    if type(actual) is not type(wanted):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, wanted, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each file under `folder`, for checking that files are unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
