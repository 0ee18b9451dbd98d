"""Test shared checkpoint storage and concurrent Spark actions."""

import time
from types import SimpleNamespace

import pytest

from marketlake.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)


def make_stub_session(master: str, **conf: str) -> SimpleNamespace:
    """Return a stub SparkSession whose context has no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_use_configured_checkpoint_dir():
    session = make_stub_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


def test_checkpoint_dir_is_required_outside_local_mode():
    assert get_checkpoint_dir(make_stub_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []

    def run_slow_action():
        time.sleep(0.2)
        results.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert results == [3]


def test_size_estimates_do_not_compound_across_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    assert df._jdf.logicalPlan().stats().sizeInBytes() < 2**63 and df.count() == 10
