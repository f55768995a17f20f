"""Saved results, timing logs, parity of the two forms, CSV round trips and comparisons."""

import glob
import os
import warnings

import pytest
from pyspark.sql import functions as F

from shopflow.operators.compare import compare_measurements
from shopflow.plans import analyses, report
from shopflow.plans.analyses import ANALYSIS_NAMES, RESULT_FILES
from shopflow.plans.timings import load_labelled_timings
from shopflow.schema import RAW_EVENT_SCHEMA
from shopflow.sources.labelled import MissingSourceWarning
from shopflow.sources.result_csv import read_result_csv, write_result_csv
from tests.helpers import rows


def _events(spark, data_dir, sf="odd"):
    return spark.read.parquet(os.path.join(data_dir, sf, "shop_events.parquet"))


@pytest.mark.parametrize("form", ["frame", "sql"])
def test_report_writes_files_in_result_order(spark, data_dir, scratch, form):
    events = _events(spark, data_dir)
    run = report.analysis_report if form == "frame" else report.analysis_report_sql
    log = rows(run(spark, events, scratch))
    assert [name for name, _ in log] == ANALYSIS_NAMES
    assert all(seconds >= 0 for _, seconds in log)
    for name in ANALYSIS_NAMES:
        expected = analyses.ANALYSES[name](events)
        saved = read_result_csv(spark, os.path.join(scratch, RESULT_FILES[name]), expected.schema)
        assert rows(saved) == rows(expected)
        assert len(glob.glob(os.path.join(scratch, RESULT_FILES[name], "*.csv"))) == 1
    timing = read_result_csv(spark, os.path.join(scratch, report.TIMING_FILE), "analysis STRING, seconds DOUBLE")
    assert [r[0] for r in rows(timing)] == ANALYSIS_NAMES
    # a rerun replaces every output
    run(spark, events, scratch)
    assert rows(read_result_csv(spark, os.path.join(scratch, report.TIMING_FILE), "analysis STRING, seconds DOUBLE")).__len__() == 5


def test_parity_all_same_also_on_empty_input(spark, data_dir):
    events = _events(spark, data_dir)
    got = rows(report.result_parity(spark, events))
    assert [r[0] for r in got] == ANALYSIS_NAMES and all(r[3] for r in got)
    assert all(r[1] == r[2] for r in got)
    empty = rows(report.result_parity(spark, events.limit(0)))
    assert all(r[1] == 0 and r[2] == 0 and r[3] for r in empty)


def test_parity_detects_a_different_order(spark):
    a = spark.createDataFrame([("x", 2), ("y", 1)], "k STRING, n BIGINT")
    b = spark.createDataFrame([("y", 1), ("x", 2)], "k STRING, n BIGINT").coalesce(1)
    assert rows(report.compare_results("t", a.coalesce(1), b)) == [("t", 2, 2, False)]
    assert rows(report.compare_results("t", a.coalesce(1), a.coalesce(1))) == [("t", 2, 2, True)]


def test_result_csv_keeps_text_exactly(spark, scratch):
    # Made-up brand texts covering quoting, spaces, Unicode and NULL versus empty.
    data = [(" lead", 9), ("trail ", 8), ('quo"te', 7), ("com,ma", 6), ("Ünïcödé ブランド", 5),
            ("", 4), (None, 3), ("NULL", 2), ("back\\slash", 1)]
    df = spark.createDataFrame(data, "brand STRING, interaction_count BIGINT")
    path = os.path.join(scratch, "04_top_brands.csv")
    write_result_csv(df, path)
    write_result_csv(df, path)  # replaced, not appended
    assert rows(read_result_csv(spark, path, df.schema)) == data


def test_compare_measurements_lines_up_labels(spark, scratch):
    # Made-up timing logs: two labels present and one path missing.
    old = os.path.join(scratch, "old.csv")
    new = os.path.join(scratch, "new.csv")
    write_result_csv(spark.createDataFrame([("q1", 3.0), ("q2", 2.0), ("q3", 1.0)], "analysis STRING, seconds DOUBLE"), old)
    write_result_csv(spark.createDataFrame([("q1", 1.5), ("q2", 0.0)], "analysis STRING, seconds DOUBLE"), new)
    sources = {"old": old, "new v1.2": new, "gone": os.path.join(scratch, "missing.csv")}
    with pytest.warns(MissingSourceWarning, match="gone"):
        long = load_labelled_timings(spark, sources)
    frames = {label: long.where(F.col("label") == label).drop("label") for label in ("old", "new v1.2")}
    wide = compare_measurements(
        frames, "analysis", "seconds", {"speedup": ("old", "new v1.2"), "unused": ("old", "gone")}
    )
    assert wide.columns == ["analysis", "new v1.2", "old", "speedup"]
    assert rows(wide) == [("q1", 1.5, 3.0, 2.0), ("q2", 0.0, 2.0, None), ("q3", None, 1.0, None)]


def test_compare_rejects_duplicate_cell_and_all_missing(spark, scratch):
    dup = spark.createDataFrame([("q1", 3.0), ("q1", 2.0)], "analysis STRING, seconds DOUBLE")
    with pytest.raises(Exception, match="duplicate"):
        compare_measurements({"old": dup}, "analysis", "seconds").collect()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        with pytest.raises(FileNotFoundError):
            load_labelled_timings(spark, {"a": os.path.join(scratch, "nope1"), "b": os.path.join(scratch, "nope2")})


def test_raw_schema_has_nine_columns():
    assert len(RAW_EVENT_SCHEMA.fields) == 9


def test_sql_form_leaves_no_view_and_keeps_existing_names(spark, data_dir, scratch):
    events = _events(spark, data_dir)
    decoy = spark.createDataFrame([("x", 1)], "event_type STRING, n BIGINT")
    decoy.createOrReplaceTempView("events")
    try:
        before = {t.name for t in spark.catalog.listTables()}
        report.analysis_report_sql(spark, events, scratch)
        assert {t.name for t in spark.catalog.listTables()} == before
        assert rows(spark.table("events")) == [("x", 1)]
    finally:
        spark.catalog.dropTempView("events")


def test_compare_timing_logs_adds_ratios_of_present_labels(spark, scratch):
    from shopflow.plans.timings import compare_timing_logs

    # Made-up timing logs for three of the four labels.
    logs = {"local - dataframe": [("a", 2.0), ("b", 3.0)], "local - sql": [("a", 1.0)], "cluster - dataframe": [("a", 4.0), ("b", 0.0)]}
    sources = {}
    for i, (label, data) in enumerate(logs.items()):
        sources[label] = os.path.join(scratch, f"{i}.csv")
        write_result_csv(spark.createDataFrame(data, "analysis STRING, seconds DOUBLE"), sources[label])
    sources["cluster - sql"] = os.path.join(scratch, "missing.csv")
    with pytest.warns(MissingSourceWarning):
        wide = compare_timing_logs(spark, sources)
    assert wide.columns == ["analysis", "cluster - dataframe", "local - dataframe", "local - sql",
                            "local - dataframe / cluster - dataframe", "local - sql / local - dataframe"]
    assert rows(wide) == [("a", 4.0, 2.0, 1.0, 0.5, 0.5), ("b", 0.0, 3.0, None, None, None)]


def test_ratios_follow_from_the_labels():
    from shopflow.plans.timings import label_ratios

    ratios = label_ratios(["cloud - sql", "local - sql", "cluster - sql", "local - dataframe", "other"])
    assert sorted(ratios) == [
        "cluster - sql / cloud - sql",
        "local - sql / cloud - sql",
        "local - sql / cluster - sql",
        "local - sql / local - dataframe",
    ]
