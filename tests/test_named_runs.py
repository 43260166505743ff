"""Runs that are stopped part-way and started again under the same name."""

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from joinery.plans import catalogue
from joinery.session import RUN_NAME_CONF, run_folder
from joinery.sources.tables import LANDED_LINES_SCHEMA
from joinery.streaming.lines import stream_typed_lines


@pytest.fixture
def named_run(spark):
    spark.conf.set(RUN_NAME_CONF, uuid.uuid4().hex)
    yield lambda job: run_folder(spark, job).removeprefix("file:")
    spark.conf.unset(RUN_NAME_CONF)


def test_catalogue_continues_and_leaves_only_whole_results(spark, sf_small, named_run, monkeypatch):
    def stopped(spark, base_dir, pair):
        return spark.range(1).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))

    whole = catalogue.STATEMENTS
    monkeypatch.setattr(catalogue, "STATEMENTS", [*whole[:5], (*whole[5][:3], stopped), *whole[6:]])
    with pytest.raises(PySparkException):
        catalogue.join_catalogue(spark, sf_small)
    folder = named_run("join_catalogue")
    first = {d: os.stat(f"{folder}/{d}/_SUCCESS").st_mtime_ns for d in os.listdir(folder) if not d.startswith("_")}
    assert first and whole[5][0] not in first

    monkeypatch.setattr(catalogue, "STATEMENTS", whole)
    sizes = {r["statement"]: r["n_rows"] for r in catalogue.join_catalogue(spark, sf_small).collect()}
    assert {d for d in os.listdir(folder) if not d.startswith("_")} == set(sizes) == {s[0] for s in whole}
    assert {name: spark.read.parquet(f"{folder}/{name}").count() for name in sizes} == sizes
    assert all(os.stat(f"{folder}/{d}/_SUCCESS").st_mtime_ns == at for d, at in first.items())


def test_line_typing_continues_from_its_checkpoint(spark, tmp_path, named_run):
    def land(*rows):
        spark.createDataFrame(rows, LANDED_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed_lines.parquet"))

    # Lines made up for this test.
    land(("f1.csv", 1, "a", " 12 ", "x", None), ("f1.csv", 2, "a", "12x", "y", "z"))
    assert [r["key"] for r in stream_typed_lines(spark, str(tmp_path)).collect()] == [12]
    land(("f2.csv", 1, "b", "-7", "v", "w"), ("f2.csv", 2, "b", None, "y", "z"))
    got = sorted((r["file_name"], r["line_no"], r["key"]) for r in stream_typed_lines(spark, str(tmp_path)).collect())
    assert got == [("f1.csv", 1, 12), ("f2.csv", 1, -7)]
    aside = spark.read.parquet(f"{named_run('stream_typed_lines')}/quarantine/data").collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in aside) == [("f1.csv", 2, "not_integer"), ("f2.csv", 2, "missing")]
