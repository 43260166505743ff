"""Laws that tie the queries together, checked on the test tables."""

import glob
import os

from pyspark.sql import functions as F

from joinery.plans import catalogue, reports, sides
from joinery.session import work_root


def test_forms_agree_and_identities_hold(spark, sf_small):
    agree = {r["kind"]: r for r in catalogue.join_forms_agree(spark, sf_small).collect()}
    assert set(agree) == {"inner", "left", "right", "full", "left_anti", "left_semi", "cross"}
    assert all(r["agree"] for r in agree.values())
    assert agree["left_anti"]["n_forms"] == 3 and agree["inner"]["n_forms"] == 2
    ids = catalogue.join_identity_checks(spark, sf_small).collect()
    assert len(ids) == 3 and all(r["holds"] and r["n_lhs"] == r["n_rhs"] for r in ids)


def test_sizes_obey_the_join_laws(spark, sf_small):
    sizes = {r["kind"]: r["est_rows"] for r in reports.approx_join_sizes(spark, sf_small).collect()}
    n_a = sides.sides(spark, sf_small)[0].count()
    assert sizes["full"] == sizes["left"] + sizes["right"] - sizes["inner"]
    assert sizes["left_anti"] + sizes["left_semi"] == n_a
    profile = reports.join_key_profile(spark, sf_small).agg(F.sum("inner_rows")).first()[0]
    assert profile == sizes["inner"] == sides.join_inner(spark, sf_small).count()


def test_skew_report_ranks_the_catch_all_key_first(spark, sf_small):
    top = reports.join_output_skew_top10(spark, sf_small).orderBy("rank").collect()
    assert top[0]["key"] == 100 and [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a["inner_rows"] >= b["inner_rows"] for a, b in zip(top, top[1:]))


def test_catalogue_written_results_hold_their_counts(spark, sf_small):
    report = {r["statement"]: r for r in catalogue.join_catalogue(spark, sf_small).collect()}
    assert len(report) == 17
    by_kind = {}
    for r in report.values():
        by_kind.setdefault(r["kind"], set()).add(r["n_rows"])
    assert all(len(v) == 1 for v in by_kind.values())


def test_hot_join_keys_at_a_low_threshold(spark, sf_small):
    spark.conf.set("joinery.skew.hotKeyRows", "50")
    try:
        got = {r["key"]: r for r in reports.hot_join_keys(spark, sf_small).collect()}
    finally:
        spark.conf.unset("joinery.skew.hotKeyRows")
    profile = reports.join_key_profile(spark, sf_small).where("key IS NOT NULL").collect()
    want = {r["key"]: r for r in profile if max(r["n_a"], r["n_b"]) >= 50}
    assert set(got) == set(want) and 100 in got
    for k, r in got.items():
        big = max(want[k]["n_a"], want[k]["n_b"])
        assert (r["n_a"], r["n_b"]) == (want[k]["n_a"], want[k]["n_b"])
        assert max(r["parts_a"], r["parts_b"]) == -(-big // 50)


def test_catalogue_runs_write_separate_complete_folders(spark, sf_small):
    catalogue.join_catalogue(spark, sf_small)
    catalogue.join_catalogue(spark, sf_small)
    root = os.path.join(work_root(spark).removeprefix("file:"), "joinery", "join_catalogue")
    runs = sorted(glob.glob(os.path.join(root, "run-*")), key=os.path.getmtime)[-2:]
    assert len(runs) == 2 and runs[0] != runs[1]
    for run in runs:
        folders = [d for d in os.listdir(run) if not d.startswith("_")]
        assert len(folders) == 17
        assert all(os.path.exists(os.path.join(run, d, "_SUCCESS")) for d in folders + ["_report"])
