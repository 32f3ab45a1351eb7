"""Tests for checkpoint directory resolution and the lifecycle of a job's concurrent steps."""

import time
from types import SimpleNamespace

import pytest

from plugtrace.runtime import overlapping, shared_folder


class FakeSparkContext:
    """Fake SparkContext that, like Spark, uses a subdirectory of the given checkpoint directory."""

    def __init__(self, master, folder):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"{folder}/new"


def session(master, conf, folder=None):
    return SimpleNamespace(sparkContext=FakeSparkContext(master, folder), conf=conf)


@pytest.mark.parametrize(
    "current, expected",
    [
        (None, "hdfs://lake/shared/new"),
        ("file:/scratch/old", "hdfs://lake/shared/new"),
        ("hdfs://lake/shared/old", "hdfs://lake/shared/old"),
    ],
)
def test_configured_checkpoint_dir_is_used(current, expected):
    conf = {"spark.checkpoint.dir": "hdfs://lake/shared"}
    assert shared_folder(session("yarn", conf, current)) == expected


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert "plugtrace-" in shared_folder(session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("yarn", {}))


def test_step_failure_is_raised_only_after_other_steps_finish(spark):
    with pytest.raises(ZeroDivisionError), overlapping(spark) as submit:
        submit(divmod, 1, 0)
        slow_future = submit(time.sleep, 0.5)
    assert slow_future.done()


def test_steps_inherit_caller_local_properties(spark):
    sc, key = spark.sparkContext, "spark.jobGroup.id"
    sc.setLocalProperty(key, "caller")
    with overlapping(spark) as submit:
        future = submit(sc.getLocalProperty, key)
        sc.setLocalProperty(key, None)
    assert future.result() == "caller"
