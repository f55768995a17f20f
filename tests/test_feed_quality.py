"""Watermark jobs over small made-up feeds: late batches are reported, far-future times change nothing."""

import os

from shopflow.schema import RAW_EVENT_SCHEMA
from shopflow.streaming import quality
from tests.helpers import rows


def _feed(spark, folder, batches):
    for i, times in enumerate(batches):
        data = [(t, "view", 1, 1, None, None, 1.0, 1, "s") for t in times]
        staged = os.path.join(folder, f"staged-{i}")
        spark.createDataFrame(data, RAW_EVENT_SCHEMA).coalesce(1).write.parquet(staged)
        (part,) = [f for f in os.listdir(staged) if f.startswith("part-")]
        os.makedirs(os.path.join(folder, "feed"), exist_ok=True)
        target = os.path.join(folder, "feed", f"{i}.parquet")
        os.rename(os.path.join(staged, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return [os.path.join(folder, x) for x in ("feed", "out", "checkpoint")]


def test_batch_of_late_rows_only_is_reported(spark, scratch):
    batches = [["2024-10-05 00:00:00 UTC"], ["2024-10-01 00:00:00 UTC", "2024-10-01 00:00:01 UTC"]]
    audit = quality.stream_late_event_audit(spark, *_feed(spark, scratch, batches), files_per_batch=1)
    assert sorted(rows(audit)) == [(0, 0, 1), (1, 2, 0)]


def test_future_time_makes_no_later_row_late(spark, scratch):
    batches = [["2024-10-05 00:00:00 UTC", "2099-01-01 00:00:00 UTC"], ["2024-10-05 00:00:00 UTC"]]
    paths = _feed(spark, scratch, batches)
    audit = quality.stream_late_event_audit(spark, *paths, files_per_batch=1)
    assert sorted(rows(audit)) == [(0, 0, 2), (1, 0, 1)]
    again = [paths[0], *(os.path.join(scratch, x) for x in ("out2", "checkpoint2"))]
    assert quality.stream_dedup_events(spark, *again, files_per_batch=1).count() == 2
