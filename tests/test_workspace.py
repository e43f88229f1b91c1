"""Tests for checkpoint directory selection, run directories and materialization."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tallywell.workspace import materialize, new_run_folder, get_checkpoint_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session(master, None))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(get_checkpoint_dir(session("local[2]", None))).is_dir()


def test_run_directories_are_unique(spark):
    assert new_run_folder(spark, "job") != new_run_folder(spark, "job")


def test_materialized_dataframe_is_computed_once(spark):
    timestamp_df = materialize(spark.range(3).select(F.current_timestamp()))
    assert timestamp_df.select("*").collect() == timestamp_df.select("*").collect()
