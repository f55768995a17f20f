"""Timing logs of analysis runs: loading per-label logs, comparing labels, auditing suites.

A suite is a set of runs meant to be compared; within a suite each label may be run more than
once, and only its latest run counts (latest logged row, ties to the larger run id).
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions import day_label, event_timestamp
from shopflow.operators.compare import add_ratios, compare_measurements, pivot_measurements
from shopflow.plans.activity import timed_groups
from shopflow.plans.analyses import EVENT_DAY_DUCKDB
from shopflow.schema import TIMING_SCHEMA
from shopflow.sources.labelled import read_labelled_csv, tagged_union

LOCAL_DATAFRAME = "local - dataframe"
LOCAL_SQL = "local - sql"
CLUSTER_DATAFRAME = "cluster - dataframe"
CLUSTER_SQL = "cluster - sql"


def label_ratios(labels: Iterable[str]) -> dict[str, tuple[str, str]]:
    """Ratios between all labels that differ in one of their parts, environment or form.

    A label reads ``environment - form``. Each ratio is named ``a / b`` after its two labels, of which
    the alphabetically later one is ``a``.
    """
    parts = {label: label.split(" - ") for label in sorted(labels)}
    pairs = [(a, b) for b, a in combinations(parts, 2) if len(parts[a]) == len(parts[b]) == 2]
    alike = [(a, b) for a, b in pairs if sum(x == y for x, y in zip(parts[a], parts[b])) == 1]
    return {f"{a} / {b}": (a, b) for a, b in alike}


def load_labelled_timings(spark: SparkSession, sources: dict[str, str]) -> DataFrame:
    """``(label, analysis, seconds)`` from one headed timing CSV per label; missing ones skipped."""
    return tagged_union(read_labelled_csv(spark, sources, TIMING_SCHEMA)).select(
        "label", "analysis", "seconds"
    )


def compare_timing_logs(
    spark: SparkSession, sources: dict[str, str], ratios: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """One row per analysis, one seconds column per label whose log exists (sorted), then the
    ratios (:func:`label_ratios` by default) whose two labels are both present. Missing logs are
    skipped with a warning; a duplicate analysis within one log raises."""
    frames = read_labelled_csv(spark, sources, TIMING_SCHEMA)
    return compare_measurements(frames, "analysis", "seconds", label_ratios(frames) if ratios is None else ratios)


def suite_comparison_table(logs: DataFrame) -> DataFrame:
    """Per (suite_id, analysis): seconds of each label's counted run side by side, with the
    standard ratios; one column per label present in the logs."""
    labels = [LOCAL_DATAFRAME, LOCAL_SQL, CLUSTER_DATAFRAME, CLUSTER_SQL]
    keys = ["suite_id", "analysis"]
    counted = latest_runs(logs).where(F.col("label").isin(labels))
    wide = pivot_measurements(counted, keys, "label", "seconds", labels)
    return add_ratios(wide, label_ratios(labels)).orderBy(*keys)


def latest_runs(logs: DataFrame) -> DataFrame:
    """Rows of the counted run of every (suite_id, label): the run whose latest row is latest,
    ties to the larger run_id.

    Runs are few compared with rows: one row per run is ranked per (suite, label), then the
    winners are joined back to their rows.
    """
    runs = logs.groupBy("suite_id", "label", "run_id").agg(F.max("logged_at").alias("run_at"))
    w = Window.partitionBy("suite_id", "label").orderBy(
        F.col("run_at").desc(), F.col("run_id").desc()
    )
    counted = runs.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return logs.join(counted.select("run_id"), "run_id", "left_semi")


def best_label_per_analysis(logs: DataFrame) -> DataFrame:
    """Per (suite_id, analysis): the fastest label among counted runs with seconds > 0."""
    usable = latest_runs(logs).where(F.col("seconds") > 0)
    best = F.min(F.struct("seconds", "label"))
    out = usable.groupBy("suite_id", "analysis").agg(
        best.alias("best"), F.count(F.lit(1)).alias("labels_compared")
    )
    return out.select(
        "suite_id",
        "analysis",
        F.col("best.label").alias("fastest_label"),
        F.col("best.seconds").alias("fastest_seconds"),
        "labels_compared",
    )


def suite_speedup_summary(
    logs: DataFrame, local: str = LOCAL_DATAFRAME, cluster: str = CLUSTER_DATAFRAME
) -> DataFrame:
    """Per analysis: suites where both labels ran, and the geometric mean, min and max of
    local seconds / cluster seconds."""
    counted = latest_runs(logs).where(F.col("label").isin(local, cluster) & (F.col("seconds") > 0))
    per_suite = counted.groupBy("suite_id", "analysis").agg(
        F.max(F.when(F.col("label") == local, F.col("seconds"))).alias("local_s"),
        F.max(F.when(F.col("label") == cluster, F.col("seconds"))).alias("cluster_s"),
    )
    both = per_suite.where(F.col("local_s").isNotNull() & F.col("cluster_s").isNotNull())
    speedup = F.col("local_s") / F.col("cluster_s")
    return both.groupBy("analysis").agg(
        F.count(F.lit(1)).alias("suites"),
        F.exp(F.avg(F.ln(speedup))).alias("geo_mean_speedup"),
        F.min(speedup).alias("min_speedup"),
        F.max(speedup).alias("max_speedup"),
    )


def timing_log_audit(logs: DataFrame) -> DataFrame:
    """Per suite: labels, extra runs, analyses, missing and unusable cells of counted runs."""
    all_runs = logs.groupBy("suite_id").agg(
        F.count_distinct("label").alias("labels"), F.count_distinct("run_id").alias("runs")
    )
    counted = latest_runs(logs).groupBy("suite_id").agg(
        F.count_distinct("analysis").alias("analyses"),
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("seconds").isNull() | (F.col("seconds") == 0), 1)).alias(
            "unusable_cells"
        ),
    )
    return all_runs.join(counted, "suite_id").select(
        "suite_id",
        "labels",
        (F.col("runs") - F.col("labels")).alias("reruns"),
        "analyses",
        (F.col("labels") * F.col("analyses") - F.col("cells")).alias("missing_cells"),
        "unusable_cells",
    )


def timing_summary_by_label(logs: DataFrame) -> DataFrame:
    """Per (label, analysis) over all runs with seconds: runs, median, min and max seconds."""
    rows = logs.where(F.col("seconds").isNotNull())
    return rows.groupBy("label", "analysis").agg(
        F.count(F.lit(1)).alias("runs"),
        F.median("seconds").alias("median_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def daily_conversion_comparison(events: DataFrame) -> DataFrame:
    """Daily view, cart and purchase counts side by side, NULL for a day without any, with
    purchase-per-view and purchase-per-cart ratios."""
    types = ["view", "cart", "purchase"]
    rows = events.where(F.col("event_type").isin(types)).withColumn("ts", event_timestamp(events))
    per_day = rows.groupBy(day_label(F.col("ts")).alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count("ts").alias("_timed")
    )
    wide = pivot_measurements(timed_groups(per_day), "event_date", "event_type", "n", types)
    ratios = {"purchase_per_view": ("purchase", "view"), "purchase_per_cart": ("purchase", "cart")}
    return add_ratios(wide, ratios).orderBy("event_date")


def cluster_break_even_rows(measurements: DataFrame) -> DataFrame:
    """Per analysis and api, the size of the event table from which the cluster is faster than the local machine.

    A line is fitted to the seconds by input rows of each label (``cluster - sql`` is the cluster with the sql api).
    ``break_even_rows`` is where the two lines meet, at least 0, or NULL unless the cluster's is flatter. Left out are
    unusable seconds, other labels, and analyses without two sizes on both sides.
    """
    usable = measurements.where((F.col("seconds") > 0) & (F.col("seconds") < float("inf")))
    usable = usable.where(F.col("label").isin([f"{p} - {a}" for p in ("cluster", "local") for a in ("dataframe", "sql")]))
    parts = F.split("label", " - ")
    lines = usable.groupBy("analysis", parts[0].alias("place"), parts[1].alias("api")).agg(
        F.regr_slope("seconds", "input_rows").alias("slope"),
        F.regr_intercept("seconds", "input_rows").alias("start"),
        F.min("input_rows").alias("least"),
        F.max("input_rows").alias("most"),
    )
    lines = lines.where("least < most")
    cluster, local = (
        lines.where(F.col("place") == place).select(
            "analysis", "api", F.col("slope").alias(f"{place}_slope"), F.col("start").alias(f"{place}_start")
        )
        for place in ("cluster", "local")
    )
    meeting = (F.col("cluster_start") - F.col("local_start")) / (F.col("local_slope") - F.col("cluster_slope"))
    return cluster.join(local, ["analysis", "api"]).select(
        "analysis",
        "api",
        (F.col("cluster_slope") * 1_000_000).alias("cluster_seconds_per_million"),
        (F.col("local_slope") * 1_000_000).alias("local_seconds_per_million"),
        F.when(F.col("cluster_slope") < F.col("local_slope"), F.greatest(meeting, F.lit(0.0))).alias("break_even_rows"),
    )


# DuckDB statements of the same results over tables named timing_logs / shop_events, for tests.
_COUNTED_ROWS = """(SELECT l.* FROM timing_logs l JOIN (
  SELECT run_id FROM (SELECT suite_id, label, run_id, row_number() OVER (PARTITION BY suite_id, label
    ORDER BY max(logged_at) DESC, run_id DESC) AS n FROM timing_logs GROUP BY suite_id, label, run_id)
  WHERE n = 1) USING (run_id))"""
FASTEST_LABELS_DUCKDB = f"""
SELECT suite_id, analysis, arg_min(label, (seconds, label)) AS fastest_label, min(seconds) AS fastest_seconds,
  count(*) AS labels_compared
FROM {_COUNTED_ROWS} WHERE seconds > 0 GROUP BY 1, 2
"""
CLUSTER_SPEEDUPS_DUCKDB = f"""
WITH s AS (SELECT suite_id, analysis,
  max(seconds) FILTER (WHERE label = 'local - dataframe') / max(seconds) FILTER (WHERE label = 'cluster - dataframe') AS x
  FROM {_COUNTED_ROWS} WHERE seconds > 0 GROUP BY 1, 2)
SELECT analysis, count(*) AS suites, exp(avg(ln(x))) AS geo_mean_speedup, min(x) AS min_speedup, max(x) AS max_speedup
FROM s WHERE x IS NOT NULL GROUP BY 1
"""
SUITE_AUDIT_DUCKDB = f"""
WITH a AS (SELECT suite_id, count(DISTINCT label) AS labels, count(DISTINCT run_id) AS runs FROM timing_logs GROUP BY 1),
     c AS (SELECT suite_id, count(DISTINCT analysis) AS analyses, count(*) AS cells,
           count(*) FILTER (WHERE seconds IS NULL OR seconds = 0) AS unusable_cells FROM {_COUNTED_ROWS} GROUP BY 1)
SELECT suite_id, labels, runs - labels AS reruns, analyses, labels * analyses - cells AS missing_cells, unusable_cells
FROM a JOIN c USING (suite_id)
"""
LABEL_TIMING_SUMMARY_DUCKDB = """
SELECT label, analysis, count(*) AS runs, median(seconds) AS median_seconds, min(seconds) AS min_seconds,
  max(seconds) AS max_seconds
FROM timing_logs WHERE seconds IS NOT NULL GROUP BY 1, 2
"""
DAILY_CONVERSION_DUCKDB = f"""
WITH d AS (SELECT {EVENT_DAY_DUCKDB} AS event_date, event_type FROM shop_events
           WHERE event_type IN ('view', 'cart', 'purchase') AND {EVENT_DAY_DUCKDB} IS NOT NULL),
     w AS (SELECT event_date,
       CAST(count(*) FILTER (WHERE event_type = 'cart') AS DOUBLE) AS cart,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS DOUBLE) AS purchase,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS DOUBLE) AS view FROM d GROUP BY 1)
SELECT event_date, nullif(cart, 0) AS cart, nullif(purchase, 0) AS purchase, nullif(view, 0) AS view,
  nullif(purchase, 0) / nullif(view, 0) AS purchase_per_view, nullif(purchase, 0) / nullif(cart, 0) AS purchase_per_cart
FROM w ORDER BY event_date
"""
SUITE_COMPARISON_DUCKDB = f"""
SELECT suite_id, analysis,
  max(seconds) FILTER (WHERE label = 'cluster - dataframe') AS "cluster - dataframe",
  max(seconds) FILTER (WHERE label = 'cluster - sql') AS "cluster - sql",
  max(seconds) FILTER (WHERE label = 'local - dataframe') AS "local - dataframe",
  max(seconds) FILTER (WHERE label = 'local - sql') AS "local - sql",
  CASE WHEN "cluster - dataframe" <> 0 THEN "cluster - sql" / "cluster - dataframe" END AS sql_by_form_on_cluster,
  CASE WHEN "cluster - dataframe" <> 0 THEN "local - dataframe" / "cluster - dataframe" END AS dataframe_by_place,
  CASE WHEN "cluster - sql" <> 0 THEN "local - sql" / "cluster - sql" END AS sql_by_place,
  CASE WHEN "local - dataframe" <> 0 THEN "local - sql" / "local - dataframe" END AS sql_by_form_locally
FROM {_COUNTED_ROWS} GROUP BY 1, 2 ORDER BY 1, 2
"""

BREAK_EVEN_ROWS_DUCKDB = """
WITH f AS (SELECT analysis, split_part(label, ' - ', 1) AS place, split_part(label, ' - ', 2) AS api,
    regr_slope(seconds, input_rows) AS b, regr_intercept(seconds, input_rows) AS a
  FROM scaling_logs WHERE seconds > 0 AND isfinite(seconds)
    AND label IN ('cluster - dataframe', 'cluster - sql', 'local - dataframe', 'local - sql')
  GROUP BY ALL HAVING count(DISTINCT input_rows) > 1)
SELECT c.analysis, c.api, c.b * 1000000, l.b * 1000000, CASE WHEN c.b < l.b THEN greatest((c.a - l.a) / (l.b - c.b), 0.0) END
FROM f c JOIN f l ON c.analysis = l.analysis AND c.api = l.api AND c.place = 'cluster' AND l.place = 'local'
"""
