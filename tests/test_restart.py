"""Restartable writes: a run stopped mid-write leaves no trace in the published table."""

import subprocess
import sys

import pytest

from spokeflow.plans import ingest
from spokeflow.plans.ingest import Landing, ingest_trips
from spokeflow.session import fresh_dir
from spokeflow.sources.sinks import VersionedTable


def test_versioned_table_ignores_unpublished_parts(spark):
    path = fresh_dir(spark, "test-versioned")
    table = VersionedTable(spark, path)
    table.commit(spark.range(5).toDF("x"), tag="first")
    # A writer stopped before its commit leaves a part folder nobody references.
    spark.range(100).toDF("x").write.parquet(f"{path}/_part=stopped")
    assert VersionedTable(spark, path).read().count() == 5
    table.commit(spark.range(7).toDF("x"), mode="append", tag="second")
    fresh = VersionedTable(spark, path)
    assert fresh.read().count() == 12
    assert fresh.has_tag("first") and fresh.has_tag("second") and not fresh.has_tag("third")
    assert fresh.tags() == {"first", "second"}


def test_stopped_before_its_tag_and_two_writers_at_once(spark, monkeypatch):
    path = fresh_dir(spark, "test-race")
    stopped = VersionedTable(spark, path)
    monkeypatch.setattr(stopped, "_mark", lambda tag: None)
    stopped.commit(spark.range(5).toDF("x"), tag="first")
    assert VersionedTable(spark, path).has_tag("first")
    # Both writers see version 0; the one that commits second must fail and change nothing.
    slow, head = VersionedTable(spark, path), stopped.latest()
    VersionedTable(spark, path).commit(spark.range(7).toDF("x"), mode="append", tag="second")
    monkeypatch.setattr(slow, "latest", lambda: head)
    with pytest.raises(Exception, match="(?i)exist"):
        slow.commit(spark.range(100).toDF("x"), mode="append", tag="third")
    fresh = VersionedTable(spark, path)
    assert fresh.read().count() == 12
    assert fresh.tags() == {"first", "second"}


def test_counts_do_not_grow_when_tasks_run_twice(small_dir):
    """In a session that repeats failed tasks, every first attempt at parsing a workbook fails."""
    script = RETRIED.format(folder=small_dir)
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    retried, clean = done.stdout.strip().splitlines()[-2:]
    assert retried == clean and "loaded" in clean


RETRIED = """
import os, tempfile
from pyspark import TaskContext
from pyspark.sql import SparkSession
from spokeflow.plans.ingest import Landing, ingest_trips
work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", work).getOrCreate())
landing = Landing.from_tables(spark, "{folder}")

def once(batches):
    yield from batches
    if TaskContext.get().attemptNumber() == 0:
        raise OSError("made to fail for the test")

cells = landing.cells.mapInPandas(once, landing.cells.schema)
for given in (Landing(landing.files, landing.lines, cells), landing):
    print(sorted(map(tuple, ingest_trips(spark, given, tempfile.mkdtemp(dir=work) + "/trips").audit.collect())))
"""
