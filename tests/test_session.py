"""Tests for Spark session helpers and epoch conversions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from millrace.functions import epoch
from millrace.session import default_settings, required_setting, new_scratch_path

CONFIG_KEY = "millrace.test.setting"


def test_default_settings_respect_explicit_config_and_are_reverted_on_exit(spark):
    with default_settings(spark, {CONFIG_KEY: "default"}):
        with default_settings(spark, {CONFIG_KEY: "default"}):
            pass
        assert spark.conf.get(CONFIG_KEY) == "default"
    with required_setting(spark, CONFIG_KEY, "chosen"), default_settings(
        spark, {CONFIG_KEY: "default"}
    ):
        assert spark.conf.get(CONFIG_KEY) == "chosen"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "job")
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/millrace/job-"
    )
    assert new_scratch_path(cluster_session, "job") != new_scratch_path(
        cluster_session, "job"
    )


@pytest.mark.parametrize(
    ("micros", "day"),
    [
        (-1, date(1969, 12, 31)),
        (0, date(1970, 1, 1)),
        (1741487400000001, date(2025, 3, 9)),
        (253402300799999999, date(9999, 12, 31)),
    ],
)
def test_epoch_conversions_ignore_session_timezone(spark, micros, day):
    micros_col = F.lit(micros).cast("bigint")
    timestamp_col = epoch.time_from_micros(micros_col)
    row = (
        spark.range(1)
        .select(
            epoch.date_from_micros(micros_col),
            timestamp_col,
            epoch.micros_from_time(timestamp_col),
        )
        .first()
    )
    assert tuple(row) == (day, epoch.EPOCH + timedelta(microseconds=micros), micros)


def test_timezone_aware_datetimes_are_converted_to_utc():
    assert (
        epoch.epoch_millis(datetime(1970, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == 0
    )
