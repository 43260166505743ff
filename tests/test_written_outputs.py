"""What jobs write beside their result: rejected rows, quarantined lines and counts."""

import glob
import os

from joinery.plans import catalogue
from joinery.session import work_root
from joinery.sources.tables import LEFT_DECLARED_SCHEMA, SIDE_A_SCHEMA
from joinery.sources.typed import read_declared


def test_rows_without_a_key_are_set_aside_whole(spark, tmp_path):
    rows = [(1, "x", None, None), (None, "y", "c", None), (1, "x", None, None), (None, "y", "c", None), (None, None, None, None)]
    spark.createDataFrame(rows, SIDE_A_SCHEMA).write.parquet(str(tmp_path / "side"))
    read = read_declared(spark, str(tmp_path / "side"), LEFT_DECLARED_SCHEMA, SIDE_A_SCHEMA)
    assert read.counts() == {"returned": 2, "rejected": 3}
    aside = spark.read.parquet(read.write_rejects(str(tmp_path / "rejects")))
    assert sorted(map(tuple, aside.collect()), key=repr) == sorted([r for r in rows if r[0] is None], key=repr)
    assert read.counts() == {"returned": 2, "rejected": 3}
    assert [tuple(r) for r in read.rows.collect()] == [(1, "x", None)] * 2


def test_catalogue_results_are_written_with_the_stronger_codec(spark, sf_small):
    catalogue.join_catalogue(spark, sf_small)
    root = os.path.join(work_root(spark).removeprefix("file:"), "joinery", "join_catalogue")
    run = max(glob.glob(os.path.join(root, "run-*")), key=os.path.getmtime)
    files = glob.glob(os.path.join(run, "*join*", "part-*.parquet"))
    assert files and all(f.endswith(".zstd.parquet") for f in files)
