"""Tests for session defaults, the shared directory and concurrent steps."""

from types import SimpleNamespace

import pytest

from starloom.runtime import (
    CHECKPOINT_SETTING,
    build_session,
    cached,
    run_concurrently,
    get_scratch_dir,
    get_shared_dir,
)
from tests.support.fixtures import settings


def mock_session_without_checkpoint_dir(master):
    """Return a mock session on `master` with no checkpoint directory configured."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={})


def test_defaults_do_not_override_explicit_settings(spark):
    config_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    with settings(spark, {config_key: "1m"}):
        assert build_session().conf.get(config_key) == "1m"
        spark.conf.unset(config_key)
        assert build_session().conf.get(config_key) == "64m"


def test_cached_dataframe_is_unpersisted_on_failure(spark):
    with pytest.raises(InterruptedError), cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
        raise InterruptedError
    assert not df.storageLevel.useMemory


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("yarn")
    session.conf[CHECKPOINT_SETTING] = "hdfs:///shared/"
    first = get_scratch_dir(session, "work")
    second = get_scratch_dir(session, "work")
    assert first != second
    assert first.startswith("hdfs:///shared/work-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_reuses_one_temp_dir():
    session = mock_session_without_checkpoint_dir("local[4]")
    assert get_shared_dir(session) == get_shared_dir(session)


def test_concurrent_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "warehouse")
    steps = {"seen": lambda: sc.getLocalProperty("team")}
    assert run_concurrently(spark, steps) == {"seen": "warehouse"}


def test_failed_step_does_not_cancel_other_steps(spark):
    counts = []
    steps = {
        "bad": lambda: 1 / 0,
        "slow": lambda: counts.append(spark.range(10).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps)
    assert counts == [10]
