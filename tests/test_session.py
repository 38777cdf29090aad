from types import SimpleNamespace

import pytest

from starmill.errors import StarmillError
from starmill.session import (
    materialize,
    run_concurrently,
    create_temp_dir,
    get_shared_dir,
)


def make_session_without_shared_dir(master: str) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(StarmillError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_shared_dir(master))


def test_local_session_falls_back_to_temp_dir():
    assert "starmill-" in get_shared_dir(make_session_without_shared_dir("local[2]"))


def test_intermediate_data_is_written_to_shared_dir(spark):
    assert create_temp_dir(spark) != create_temp_dir(spark)
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
