from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.sql.functions import array, lit, struct

from adfunnel.functions.frames import create_literal_table
from adfunnel.plans.landing import describe_sources, load_sources
from adfunnel.sources.store import Table
from adfunnel.sources.warehouse import CATALOG, SchemaMismatchError, Sources
from tests.support import (
    CATEGORIES,
    DAY,
    utc_timestamp,
    get_file_mtimes,
    collect_as_dict,
    collect_sorted_rows,
    table,
    visit,
    write_sources,
)

NOTES_TABLE = Table("notes", "name string, size int, month string", "month")


def make_notes_df(spark, *rows):
    return create_literal_table(spark, rows, NOTES_TABLE.schema)


def test_schema_mismatch_fails_load_and_reports_invalid_columns(spark, tmp_path, store):
    location = write_sources(spark, tmp_path / "in")
    parquet.write_table(
        pa.table({"category": ["1010"]}), f"{location}/categories.parquet"
    )
    visits_df = table(spark, "visits", []).withColumn(
        "touches", array(struct(lit("1").alias("category_id")))
    )
    parquet.write_table(visits_df.toArrow(), f"{location}/visits.parquet")
    with pytest.raises(SchemaMismatchError) as exc_info:
        load_sources(Sources(spark, location), store)
    for message in (
        "category is string, expected bigint",
        "vertical is missing",
        "touches[].lead_count is missing",
    ):
        assert message in str(exc_info.value)
    assert not Path(store.root).exists()


def test_load_sources_renames_columns_preserves_rows_and_is_idempotent(
    spark, tmp_path, store
):
    visits = [visit(), visit(), visit(None, None, day=date(2026, 1, 1), campaign=" é ")]
    location = write_sources(spark, tmp_path / "in", visits=visits)
    parquet.write_table(
        pa.table({"line": ["pty"], "cat code": [1010], "extra": [1]}),
        f"{location}/categories.parquet",
    )
    sources = Sources(
        spark,
        location,
        columns={"categories": {"cat code": "category", "line": "vertical"}},
    )
    for _ in range(2):
        loaded_sources = load_sources(sources, store)
    assert collect_sorted_rows(loaded_sources.read("categories")) == [(1010, "pty")]
    assert collect_sorted_rows(loaded_sources.read("visits")) == collect_sorted_rows(
        sources.read("visits")
    )
    assert Path(loaded_sources.path("visits"), f"date={DAY}").is_dir()
    assert (
        collect_as_dict(describe_sources(loaded_sources), "table_name", "days")["leads"]
        == 0
    )
    with pytest.raises(ValueError, match="onto themselves"):
        load_sources(loaded_sources, store)


def test_sources_can_be_orc_files_or_catalog_tables(spark, tmp_path):
    categories_df = table(spark, "categories", CATEGORIES)
    categories_df.write.orc(str(tmp_path / "categories.orc"))
    categories_df.createOrReplaceGlobalTempView("categories")
    for sources in (
        Sources(spark, str(tmp_path), "orc"),
        Sources(spark, "global_temp", CATALOG),
    ):
        sources.verify(["categories"])
        assert collect_sorted_rows(sources.read("categories")) == CATEGORIES


def test_as_loaded_by_excludes_rows_loaded_after_cutoff(spark, tmp_path):
    visits = [
        visit("in time", loaded=utc_timestamp(DAY, 27)),
        visit("late", loaded=utc_timestamp(DAY, 27.001)),
    ]
    sources = Sources(
        spark, write_sources(spark, tmp_path, visits=visits)
    ).as_loaded_by(utc_timestamp(DAY, 27))
    assert collect_sorted_rows(sources.visits(), "client_id") == [("in time",)]


def test_new_store_is_empty(store):
    assert store.read(NOTES_TABLE).columns == ["name", "size", "month"]
    assert store.read(NOTES_TABLE).isEmpty() and store.progress("job") == {}


def test_replace_partitions_clears_partitions_without_new_rows_and_preserves_unlisted(
    spark, store
):
    store.replace(
        NOTES_TABLE,
        make_notes_df(spark, ("a", 1, "01"), ("b", 1, "02"), ("c", 1, "03")),
    )
    original_mtimes = get_file_mtimes(store.path("notes", "month=03"))
    store.replace_partitions(
        NOTES_TABLE,
        make_notes_df(spark, ("d", 2, "01"), ("unlisted", 2, "03")),
        ["01", "02"],
    )
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [
        ("c", 1, "03"),
        ("d", 2, "01"),
    ]
    assert get_file_mtimes(store.path("notes", "month=03")) == original_mtimes


def test_partition_value_cannot_cause_path_traversal(spark, store):
    traversal_path = "01/../../progress"
    store.record("job", done=True)
    store.replace(
        NOTES_TABLE, make_notes_df(spark, ("a", 1, "01"), ("b", 1, traversal_path))
    )
    store.replace_partitions(NOTES_TABLE, make_notes_df(spark), [traversal_path])
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [
        ("a", 1, "01")
    ] and store.progress("job") == {"done": True}


def test_upsert_inserts_and_updates_with_null_safe_keys(spark, store):
    for rows in (
        [(None, 1, "01"), ("kept", 1, "01"), ("elsewhere", 1, "02")],
        [(None, 5, "01"), ("new", None, "01")],
    ):
        store.overwrite_partitions(
            NOTES_TABLE,
            store.upserted(NOTES_TABLE, make_notes_df(spark, *rows), ["name"]),
        )
    assert collect_as_dict(store.read(NOTES_TABLE), "name", "size") == {
        None: 5,
        "kept": 1,
        "new": None,
        "elsewhere": 1,
    }


def test_replace_partitions_clears_nested_partition(spark, store):
    daily_table = Table(
        "days", "size int, month string, date date", "date", filed_under=("month",)
    )
    df = create_literal_table(
        spark, [(1, "08", DAY), (2, "08", date(2026, 8, 1))], daily_table.schema
    )
    store.overwrite_partitions(daily_table, df)
    store.replace_partitions(daily_table, df.filter(lit(False)), [date(2026, 8, 1)])
    assert collect_sorted_rows(store.read(daily_table)) == [(1, "08", DAY)]


def test_progress_updates_are_merged_by_key(store):
    store.record("job", day=DAY, done=False)
    store.record("job", done=True)
    assert store.progress("job") == {"day": "2026-08-12", "done": True}
    assert [path.name for path in get_file_mtimes(store.root)] == ["job.json"]
