"""Landed event files: every line but the first counts, and each file is ingested once."""

import os

import pytest

from shopflow.plans.incremental import ingest_new_files, read_ingested_events
from shopflow.plans.raw_lines import quarantine_ingest, quarantine_outputs
from shopflow.sources.csv_events import read_raw_events
from shopflow.streaming.raw_files import stream_ingest_raw_files
from tests.helpers import rows

# Made-up files: the first has a blank header line, and a line of spaces among its rows.
FILES = {
    "a b.csv": "\n2024-10-01 00:00:00 UTC,view,1\n  \n\n2024-10-01 00:00:01 UTC,cart,2\n",
    "été+1.csv": "header\r\n2024-10-01 00:00:02 UTC,view,3\r\n",
}
EXPECTED = [("a b.csv", None, None), ("a b.csv", "cart", 2), ("a b.csv", "view", 1), ("été+1.csv", "view", 3)]


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "land")
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    return folder


def test_blank_first_line_and_line_of_spaces(spark, landing, scratch):
    expected = sorted((e[1:] for e in EXPECTED), key=str)
    assert sorted(rows(read_raw_events(spark, landing).select("event_type", "product_id")), key=str) == expected
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")
    streamed = stream_ingest_raw_files(spark, landing, out, checkpoint).select("event_type", "product_id")
    assert sorted(rows(streamed), key=str) == expected


def test_first_lines_of_split_files(spark, scratch):
    for name in "ab":
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.writelines(f"t,view,{i}\n" for i in range(2000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(r[0] for r in rows(read_raw_events(spark, scratch).select("product_id")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted([*range(1, 2000)] * 2)


def test_each_file_once_however_its_folder_is_written(spark, landing, scratch):
    table = os.path.join(scratch, "table")
    parent, name = os.path.split(landing)
    assert ingest_new_files(spark, landing, table) == 2
    for spelling in (f"{parent}/./{name}", f"{landing}/", os.path.relpath(landing), f"file:{landing}"):
        assert ingest_new_files(spark, spelling, table) == 0, spelling
    got = rows(read_ingested_events(spark, table).select("file_name", "event_type", "product_id"))
    assert sorted(got, key=str) == sorted(EXPECTED, key=str)


def test_carriage_return_inside_a_line_stays_in_its_row(spark, scratch):
    landing = os.path.join(scratch, "land")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w", newline="") as f:
        f.write("header\r\n2024-10-01 00:00:00 UTC,view,1,2,c,br\rand,1.5,3,s\r\n2024-10-01 00:00:01 UTC,cart,2,2,c,b,1,3,t\r\r\n")
    expected = [(1, "br\rand", "s"), (2, "b", "t\r")]
    columns = ["product_id", "brand", "user_session"]
    assert sorted(rows(read_raw_events(spark, landing).select(columns))) == expected
    table, out, checkpoint = (os.path.join(scratch, x) for x in ("table", "out", "checkpoint"))
    ingest_new_files(spark, landing, table)
    assert sorted(rows(read_ingested_events(spark, table).select(columns))) == expected
    assert sorted(rows(stream_ingest_raw_files(spark, landing, out, checkpoint).select(columns))) == expected
    events = quarantine_ingest(spark, landing, *quarantine_outputs(os.path.join(scratch, "checked")))
    assert events.count() == 0
    kept = spark.read.parquet(quarantine_outputs(os.path.join(scratch, "checked"))[0])
    assert sorted(rows(kept.select(columns))) == expected


def test_file_names_with_pattern_characters_load_once(spark, scratch):
    landing, table = os.path.join(scratch, "land"), os.path.join(scratch, "table")
    os.makedirs(landing)
    names = ["ev1.csv", "ev[1].csv", "ev*.csv", "ev?.csv", "ev{1,2}.csv", "ev\\1.csv"]
    for number, name in enumerate(names):
        with open(os.path.join(landing, name), "w") as f:
            f.write(f"header\n2024-10-01 00:00:00 UTC,view,{number}\n")
        assert ingest_new_files(spark, landing, table) == 1
    got = rows(read_ingested_events(spark, table).select("file_name", "product_id"))
    assert sorted(got) == sorted((name, number) for number, name in enumerate(names))
