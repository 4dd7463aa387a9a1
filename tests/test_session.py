import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from adfunnel.session import (
    ARROW_BATCH_BYTES_KEY,
    narrow_arrow_rows,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def make_fake_session(master: str, **conf: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_configured_shared_dir():
    cluster_session = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs://shared/tmp/"}
    )
    first_path = new_scratch_path(cluster_session, "x")
    second_path = new_scratch_path(cluster_session, "x")
    assert first_path.startswith("hdfs://shared/tmp/x-") and first_path != second_path


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_action])
    assert completed
    assert run_concurrently(spark, [spark.range(3).count, spark.range(2).count]) == [
        3,
        2,
    ]


def test_arrow_byte_limit_override_is_scoped_to_context_manager(spark):
    original_conf = spark.conf.getAll
    sc = spark.sparkContext
    with narrow_arrow_rows(spark):
        assert (
            sc.getLocalProperty(ARROW_BATCH_BYTES_KEY) == str(2**31 - 1)
            and spark.conf.getAll == original_conf
        )
    assert sc.getLocalProperty(ARROW_BATCH_BYTES_KEY) is None
