"""Tests for running jobs on a cluster: shared scratch storage and UDF serialization."""

import subprocess
import sys
from unittest import mock

import pytest
from pyspark.serializers import CloudPickleSerializer

from shelfcast.plans.catalog import JOBS
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def make_cluster_session(conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="a folder that all executors share"):
        get_shared_folder(make_cluster_session({}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, [lambda: materialize(outer_df)]),
        ]
        paths = [path for df in scoped_dfs for path in df.inputFiles()]
        assert paths and all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert materialize(outer_df).count() == 3


@pytest.mark.parametrize(
    "name",
    [
        "family_periodogram",
        "series_level_shifts",
        "smooth_seasonal_forecast",
    ],
)
def test_udfs_deserialize_without_shelfcast_installed(spark, small_dir, name):
    payloads = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_payload(serializer, command):
        payloads.append(original_dumps(serializer, command))
        return payloads[-1]

    with mock.patch.object(CloudPickleSerializer, "dumps", capture_payload):
        JOBS[name](spark, small_dir)
    unpickle_script = "import pickle, sys; sys.modules['shelfcast'] = None; pickle.load(sys.stdin.buffer)"
    assert payloads
    for payload in payloads:
        subprocess.run(
            [sys.executable, "-c", unpickle_script],
            input=payload,
            check=True,
            timeout=120,
        )


def test_compact_materialization_reduces_size_and_preserves_rows(spark):
    input_df = spark.range(0, 20_000, 1, 1)
    materialized_dfs = materialize(input_df), materialize(input_df, compact=True)
    default_bytes, compact_bytes = (
        files.get_size_bytes(spark, *df.inputFiles()) for df in materialized_dfs
    )
    assert (
        compact_bytes < 0.75 * default_bytes
        and materialized_dfs[1].collect() == input_df.collect()
    )
