"""Tests that stored tables stay consistent across crashes, reruns and updates in any order."""

import datetime as dt
import random
from collections import Counter
from pathlib import Path

import pytest
from shelfcast.panel import SERIES_DAY_KEY
from shelfcast.sources import files, keyed_table
from shelfcast.sources.keyed_table import REMOVED, KeyedTable
from shelfcast.sources.outputs import Output
from shelfcast.sources.tables import get_table_fingerprint
from tests.awkward import generate_edge_case_tables, write_tables
from tests.faults import SimulatedCrash


def test_failed_run_is_not_published(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="Found no saved model"):
        output.current("saved model")
    with output.publish() as run_dir:
        files.write_json(spark, f"{run_dir}/run.json", {"run": "fïrst"})
    with pytest.raises(SimulatedCrash), output.publish() as run_dir:
        files.write_json(spark, f"{run_dir}/run.json", {"run": "second"})
        raise SimulatedCrash
    assert files.read_json(spark, f"{output.current()}/run.json") == {"run": "fïrst"}
    with output.publish() as run_dir:
        files.write_json(spark, f"{run_dir}/run.json", {"run": "third"})
    assert files.read_json(spark, f"{output.current()}/run.json") == {"run": "third"}


def test_fingerprint_changes_when_table_is_overwritten(spark, tmp_path):
    original_fingerprint = get_table_fingerprint(
        spark, write_tables(tmp_path), "stores"
    )
    assert get_table_fingerprint(spark, str(tmp_path), "stores") == original_fingerprint
    write_tables(tmp_path, stores=[(1, "Town", "State", "A", 1)])
    assert get_table_fingerprint(spark, str(tmp_path), "stores") != original_fingerprint


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, expected = random.Random(5), {}
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(12), 5)
        ]
        table = KeyedTable(spark, str(tmp_path), ["key"], max_change_sets=2)
        table.merge(
            spark.createDataFrame(changes, f"key int, turn int, {REMOVED} boolean")
        )
        expected |= {key: None if removed else batch_id for key, _, removed in changes}
        active_rows = [item for item in expected.items() if item[1] is not None]
        assert sorted(table.read().collect()) == sorted(active_rows)
        file_counts = Counter(
            Path(path).parent.name for path in table.read().inputFiles()
        )
        assert max(file_counts.values()) <= 3
    assert len(list(tmp_path.glob("v*"))) > 8


def read_stored_features(spark, base_dir):
    return (
        KeyedTable(spark, f"{base_dir}/lag_features", SERIES_DAY_KEY).read().toArrow()
    )
