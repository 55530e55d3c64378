"""Tests for shipping the package to executors, so they need no local installation."""

from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkFiles

from tallyard.primitives import batches
from tallyard.shipping import ARCHIVE_NAME, ship_package


def test_ship_package_is_idempotent(spark):
    ship_package(spark)
    ship_package(spark)
    assert [Path(uri).name for uri in spark.sparkContext.listFiles].count(
        ARCHIVE_NAME
    ) == 1
    with ZipFile(SparkFiles.get(ARCHIVE_NAME)) as archive:
        assert "tallyard/primitives/ledger.py" in archive.namelist()


def test_output_is_fully_buffered_even_when_it_spills(monkeypatch):
    monkeypatch.setattr(batches, "HELD_BYTES", 100)
    source = iter(range(1000))
    output = batches.buffer_output(source)
    assert (
        next(output) == 0
        and next(source, None) is None
        and list(output) == [*range(1, 1000)]
    )
