import os

import pytest

from shopflow import jobs
from shopflow.plans import raw_lines
from tests.helpers import assert_same, duck, rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_validate_raw_lines_matches_duckdb(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    assert_same(rows(jobs.validate_raw_lines(spark, tables)), duck(tables, raw_lines.LINE_STATUS_DUCKDB))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_file_header_audit_matches_duckdb(spark, data_dir, sf):
    tables = os.path.join(data_dir, sf)
    assert_same(rows(jobs.file_header_audit(spark, tables)), duck(tables, raw_lines.FILE_HEADER_AUDIT_DUCKDB))


def test_statuses_on_made_up_lines(spark):
    # Made-up lines, one per status.
    good = "2024-10-01 00:00:00 UTC,view,1,2,a.b,acme,1.50,7,s1"
    data = [
        (1, "f", 1, "event_time,event_type"),
        (2, "f", 2, ""),
        (3, "f", 3, "\r"),
        (4, "f", 4, "2024-10-01 00:00:00 UTC,view"),
        (5, "f", 5, good + ",extra"),
        (6, "f", 6, good.replace("00:00:00", "24:00:00")),
        (7, "f", 7, good.replace(",1.50,", ",\"12,50\",")),
        (8, "f", 8, good.replace(",7,", ",99999999999999999999,")),
        (9, "f", 9, good + "\r"),
        (10, "f", 10, '"2024-10-01 00:00:00 UTC",view,,,"a, ""b""",,,,'),
        (11, "f", 11, ",,,,,,,,"),
        (12, "f", 12, good.replace(",1.50,", ",NaN,")),
    ]
    df = spark.createDataFrame(data, "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING")
    got = {r.line_id: r.status for r in raw_lines.validate_raw_lines(df).collect()}
    assert got == {
        1: "header", 2: "blank", 3: "blank", 4: "short", 5: "long", 6: "bad_time",
        7: "bad_number", 8: "bad_number", 9: "ok", 10: "ok", 11: "ok", 12: "bad_number",
    }
