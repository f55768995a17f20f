"""Readers: numbered lines across file splits, relative names, typed CSV scans."""

import os

from pyspark.sql import functions as F

from shopflow.sources.csv_events import read_numbered_lines, read_raw_events, relative_name
from tests.helpers import rows


def test_line_numbers_exact_when_a_file_is_split(spark, scratch):
    folder = os.path.join(scratch, "landing", "2024-10")
    os.makedirs(folder)
    # Made-up lines of varying length, including blank ones and a trailing carriage return.
    lines = [f"line {i} " + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") for i in range(1, 3001)]
    lines[10] = ""
    with open(os.path.join(folder, "big.csv"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.csv"), "w") as f:
        f.write("a\nb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        root = os.path.join(scratch, "landing")
        assert spark.read.text(os.path.join(folder, "big.csv")).rdd.getNumPartitions() > 5
        df = read_numbered_lines(spark, root).withColumn("name", relative_name(F.col("file_path"), root))
        got = {(r.name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {("2024-10/big.csv", i + 1): line.rstrip("\r") for i, line in enumerate(lines)}
    expected.update({("2024-10/small.csv", 1): "a", ("2024-10/small.csv", 2): "b"})
    assert got == expected


def test_typed_scan_of_dirty_rows(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    # Made-up export with dirty values.
    with open(path, "w") as f:
        f.write("h1,h2,h3,h4,h5,h6,h7,h8,h9\n")
        f.write('2024-10-01 00:00:00 UTC, view,12,n/a,"a,b","x ""q""",NaN,abc1,s\n')
        f.write("2024-10-01 00:00:00 UTC,view\n")
        f.write("t,e,1,2,c,b,1.5,3,s,extra\n")
        f.write('"",NULL,,,,,"12,50",,\n')
    got = rows(read_raw_events(spark, path))
    assert got[0][:6] == ("2024-10-01 00:00:00 UTC", " view", 12, None, "a,b", 'x "q"')
    assert got[0][6] != got[0][6] and got[0][7:] == (None, "s")  # NaN price
    assert got[1] == ("2024-10-01 00:00:00 UTC", "view") + (None,) * 7
    assert got[2] == ("t", "e", 1, 2, "c", "b", 1.5, 3, "s")
    assert got[3] == (None, "NULL", None, None, None, None, None, None, None)
