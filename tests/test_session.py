"""Test checkpoint directory resolution and that intermediate results survive executor loss."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from loangauge.plans import get_named_plans
from loangauge.session import (
    CHECKPOINT_DIR_KEY,
    CHECKPOINT_DIR_ENV_VAR,
    new_checkpoint_path,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows


def make_mock_session(master, **conf):
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_checkpoint_paths_are_unique_under_configured_dir():
    spark = make_mock_session("yarn", **{CHECKPOINT_DIR_KEY: "hdfs:///scratch/"})
    assert new_checkpoint_path(spark, "book").startswith(
        "hdfs:///scratch/loangauge/book-"
    )
    assert new_checkpoint_path(spark, "book") != new_checkpoint_path(spark, "book")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_rejects_local_warehouse_on_cluster(monkeypatch, master):
    monkeypatch.delenv(CHECKPOINT_DIR_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(
            make_mock_session(master, **{"spark.sql.warehouse.dir": "file:/warehouse"})
        )


@pytest.mark.parametrize(
    "master, warehouse",
    [("local[2]", "file:/warehouse"), ("yarn", "hdfs:///warehouse")],
)
def test_checkpoint_dir_falls_back_to_warehouse(monkeypatch, master, warehouse):
    monkeypatch.delenv(CHECKPOINT_DIR_ENV_VAR, raising=False)
    spark = make_mock_session(master, **{"spark.sql.warehouse.dir": warehouse})
    assert get_checkpoint_dir(spark) == f"{warehouse}/checkpoints"
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        f"{warehouse}/checkpoints"
    )


def test_spark_conf_takes_precedence_over_env_var(monkeypatch):
    monkeypatch.setenv(CHECKPOINT_DIR_ENV_VAR, "/fast-disk")
    assert get_checkpoint_dir(make_mock_session("local[2]")) == "/fast-disk"
    assert (
        get_checkpoint_dir(
            make_mock_session("local[2]", **{CHECKPOINT_DIR_KEY: "/named"})
        )
        == "/named"
    )


@pytest.mark.parametrize(
    "name", ["audit_sample", "npa_by_size_decile", "collections_worklist"]
)
def test_result_survives_loss_of_shuffle_output_and_cache(spark, small_folder, name):
    df = get_named_plans()[name](spark, small_folder)
    before = df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert before
    assert_same_rows(df.collect(), before)
