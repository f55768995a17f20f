"""Steps over a whole table use more tasks when there are more rows, so that none grows with the table."""

import pytest
from pyspark.sql import functions as F

from shopflow.operators import spread
from shopflow.operators.sequence import ordered_segments
from shopflow.plans import activity, cleaning, models, sequences, store
from shopflow.schema import RAW_EVENT_SCHEMA
from shopflow.streaming.feed import _merged_visits

ROWS = 2000


@pytest.fixture(scope="module")
def events(spark):
    n = F.col("id")
    time = F.format_string("2024-10-%02d %02d:00:00 UTC", n % 5 + 1, n % 24)
    columns = [time, F.lit("view"), n % 40, n % 7, F.lit("a.b"), F.lit("acme"), (n % 9).cast("double"), n % 50, (n % 60).cast("string")]
    named = [c.cast(f.dataType).alias(f.name) for c, f in zip(columns, RAW_EVENT_SCHEMA, strict=True)]
    return spark.range(ROWS).select(*named)


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)


@pytest.mark.parametrize(
    "plan",
    [activity.dedup_events, sequences.sessionize_by_gap, sequences.price_change_history,
     sequences.product_next_view_transitions, models.visit_features],
)
def test_rows_are_dealt_to_tasks_by_their_number(events, small_tasks, plan):
    physical = plan(events)._jdf.queryExecution().executedPlan().toString()
    assert f", {ROWS // 50}), REPARTITION_BY_NUM" in physical


@pytest.mark.parametrize("plan", [sequences.sessionize_by_gap, sequences.price_change_history])
def test_ordered_rows_are_not_dealt_again_for_the_summaries(spark, events, small_tasks, monkeypatch, plan):
    numbered = []
    monkeypatch.setattr(sequences, "ordered_segments", lambda *a, **b: numbered.append(ordered_segments(*a, **b)) or numbered[0])
    plan(events)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = numbered[0].select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert parts > ROWS // 50 // 2


def _rows_per_file(spark, path):
    return [n for (n,) in spark.read.parquet(path).groupBy(F.input_file_name()).count().select("count").collect()]


def test_day_folders_are_written_by_small_tasks(spark, events, small_tasks, scratch):
    distinct = events.withColumn("price", F.monotonically_increasing_id().cast("double"))
    store.write_events_by_day(spark, distinct, f"{scratch}/by_day")
    cleaning.write_day_store(distinct, f"{scratch}/store")
    for path in (f"{scratch}/by_day", f"{scratch}/store"):
        counts = _rows_per_file(spark, path)
        assert sum(counts) == ROWS and max(counts) <= 150


def test_rebalanced_files_are_put_together_from_small_pieces(spark, events, small_tasks, scratch):
    pieces = store._even_pieces(spark, events, 40).groupBy(F.spark_partition_id()).count().collect()
    assert len(pieces) == 40 and max(n for _, n in pieces) <= 75
    distinct = events.withColumn("price", F.monotonically_increasing_id().cast("double"))
    written = store.rebalance_event_store(spark, distinct, f"{scratch}/even", num_files=4)
    counts = _rows_per_file(spark, f"{scratch}/even")
    assert len(counts) == 4 and max(counts) - min(counts) <= 20
    assert written.exceptAll(distinct).isEmpty() and distinct.exceptAll(written).isEmpty()


def test_visits_of_batches_that_overlap_become_one(spark):
    parts = spark.sql("""
        SELECT 1L AS user_id, CAST(a AS TIMESTAMP_NTZ) AS visit_start, CAST(b AS TIMESTAMP_NTZ) AS visit_end, 2L AS events
        FROM VALUES ('2024-10-01 10:00:00', '2024-10-01 12:00:00'), ('2024-10-01 10:10:00', '2024-10-01 10:20:00'),
          ('2024-10-01 12:30:00', '2024-10-01 12:40:00'), ('2024-10-01 13:10:01', '2024-10-01 13:20:00') AS t(a, b)""")
    visits = _merged_visits(parts, ["user_id"], 1800).orderBy("visit_start").collect()
    assert [(v.visit_start.hour, v.visit_end.hour, v.visit_end.minute, v.events) for v in visits] == [(10, 12, 40, 6), (13, 13, 20, 2)]
