import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from adfunnel.cli import main
from adfunnel.plans.live import read_live
from adfunnel.plans.visit_buckets import CAMPAIGN_AD_LEADS
from adfunnel.sources.store import Store
from adfunnel.streaming.daily_spend import read_daily_spend
from tests.support import (
    DAY,
    spend_row,
    lead_row,
    collect_sorted_rows,
    visit,
    write_sources,
)


def test_refresh_publish_and_restore_to_another_store(
    spark, data_dir, tmp_path, store, capsys
):
    common_args = [
        "--sources",
        str(data_dir / "sf0.01"),
        "--store",
        store.root,
        "--as-of",
        "2026-08-22",
    ]
    for command in (
        ["refresh", "--recount-saves"],
        ["backfill", "2026-07"],
        ["merge-late"],
        ["publish"],
    ):
        assert main([*command, *common_args]) == 0
    assert capsys.readouterr().out.count(": written") == 7
    monthly = json.loads(Path(store.path("documents", "monthly.json")).read_bytes())
    assert (list(monthly["monthly_summary"]), monthly["current_month"]) == (
        ["2026-07", "2026-08"],
        "2026-08",
    )

    target_store = Store(spark, str(tmp_path / "other"))
    assert (
        main(
            [
                "restore",
                "live",
                store.path("documents", "live.json"),
                "--store",
                target_store.root,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        read_live(target_store).campaigns
    ) == collect_sorted_rows(read_live(store).campaigns)
    assert (
        main(
            [
                "restore",
                "live",
                str(tmp_path / "missing.json"),
                "--store",
                target_store.root,
            ]
        )
        == 1
    )


def test_compact_attribute_and_health_commands_succeed(spark, tmp_path, store, capsys):
    sources_dir = write_sources(
        spark, tmp_path / "in", visits=[visit()], leads=[lead_row()]
    )
    common_args = ["--store", store.root, "--as-of", "2026-09-01"]
    for command in (
        ["merge-late"],
        ["attribute", "--buckets", "2"],
        ["health", "--window-days", "7"],
    ):
        assert main([*command, "--sources", sources_dir, *common_args]) == 0
    assert (
        main(["compact", *common_args]) == 0
        and "compacted 2026-08" in capsys.readouterr().out
    )
    assert collect_sorted_rows(store.read(CAMPAIGN_AD_LEADS)) == [(DAY, "spring", 1, 1)]


def test_refresh_exits_with_error_when_validation_fails(spark, tmp_path, store, capsys):
    assert (
        main(
            [
                "refresh",
                "--sources",
                write_sources(spark, tmp_path / "in"),
                "--store",
                store.root,
            ]
        )
        == 1
    )
    assert "live: failed (too few rows" in capsys.readouterr().out


def test_publish_fails_before_first_refresh(store, capsys):
    assert main(["publish", "--sources", "unused", "--store", store.root]) == 1
    assert "never been refreshed" in capsys.readouterr().out


def test_source_with_missing_column_is_rejected_unless_mapped(
    spark, tmp_path, store, capsys
):
    sources_dir = write_sources(spark, tmp_path / "in", visits=[visit()])
    parquet.write_table(
        pa.table({"category": [1010], "line": ["pty"]}),
        f"{sources_dir}/categories.parquet",
    )
    command = [
        "merge-late",
        "--sources",
        sources_dir,
        "--store",
        store.root,
        "--as-of",
        "2026-08-22",
    ]
    assert (
        main(command) == 1
        and "categories.vertical is missing" in capsys.readouterr().out
    )
    assert not Path(store.root).exists()
    assert main([*command, "--columns", '{"categories": {"line": "vertical"}}']) == 0


def test_landed_sources_can_be_streamed(spark, tmp_path, store):
    sources_dir = write_sources(spark, tmp_path / "in", spend=[spend_row(7)])
    assert main(["land", "--sources", sources_dir, "--store", store.root]) == 0
    assert (
        main(
            [
                "stream",
                "daily-spend",
                "--sources",
                store.path("sources"),
                "--store",
                store.root,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(read_daily_spend(store)) == [(DAY, "spring", 1, 7)]


def test_invalid_month_is_rejected_during_argument_parsing():
    with pytest.raises(SystemExit):
        main(["backfill", "2026-13", "--sources", "unused", "--store", "unused"])
