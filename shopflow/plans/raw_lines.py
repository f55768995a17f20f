"""Checks on raw CSV lines before ingest, and ingest with a quarantine for rejected lines.

``classify_lines`` gives every line one status, the first that applies: ``header`` (line 1),
``blank``, ``short`` (< 9 fields), ``long`` (> 9), ``bad_time`` (a non-empty time that is not
exactly ``yyyy-MM-dd HH:mm:ss UTC`` naming a real moment), ``bad_number`` (a non-empty id that is
not an optional minus and digits within 64 bits, or a non-empty price that is not an optional
minus, digits and an optional fraction), else ``ok``. Fields are positional; text fields are
not judged. All of it is per-row built-in expressions, so it scales with the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions import parse_event_time
from shopflow.functions.csv_line import BOM, csv_fields, strip_trailing_cr
from shopflow.plans.ingest import check_output_location
from shopflow.schema import EVENT_COLUMNS, EXPECTED_HEADER
from shopflow.sources.csv_events import read_numbered_lines, relative_name

_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_ID_FIELDS = (3, 4, 8)  # product_id, category_id, user_id (1-based positions)
_PRICE_FIELD = 7
N_FIELDS = len(EVENT_COLUMNS)


def _field(fields: Column, position: int) -> Column:
    return F.get(fields, position - 1)


def _bad_id(value: Column) -> Column:
    valid = value.rlike(_INTEGER) & value.try_cast(T.LongType()).isNotNull()
    return (value != "") & ~valid


def _status(line_no: Column, text: Column, fields: Column) -> Column:
    n = F.size(fields)
    time_text = _field(fields, 1)
    bad_time = (time_text != "") & parse_event_time(time_text).isNull()
    bad_number = F.lit(False)
    for pos in _ID_FIELDS:
        bad_number = bad_number | _bad_id(_field(fields, pos))
    price = _field(fields, _PRICE_FIELD)
    bad_number = bad_number | ((price != "") & ~price.rlike(_DECIMAL))
    return (
        F.when(line_no == 1, "header")
        .when(text == "", "blank")
        .when(n < N_FIELDS, "short")
        .when(n > N_FIELDS, "long")
        .when(bad_time, "bad_time")
        .when(bad_number, "bad_number")
        .otherwise("ok")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``line_no``, and ``text`` without its line end) with ``fields`` and ``status`` added."""
    with_fields = lines.withColumn("fields", csv_fields(F.col("text")))
    return with_fields.withColumn(
        "status", _status(F.col("line_no"), F.col("text"), F.col("fields"))
    )


def validate_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """``(line_id, file_name, line_no, status)`` for every line of the raw-lines table."""
    lines = raw_lines.withColumn("text", strip_trailing_cr(F.col("line")))
    return classify_lines(lines).select("line_id", "file_name", "line_no", "status")


def file_header_audit(raw_lines: DataFrame) -> DataFrame:
    """One row per file: BOM, CRLF and header checks of line 1, data and blank line counts."""
    line = F.col("line")
    first = F.col("line_no") == 1
    no_bom = F.when(line.startswith(BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)
    header_text = strip_trailing_cr(no_bom)
    data = F.col("line_no") > 1
    return raw_lines.groupBy("file_name").agg(
        F.bool_or(first & line.startswith(BOM)).alias("has_bom"),
        F.bool_or(first & line.endswith("\r")).alias("crlf"),
        F.bool_or(first & (header_text == EXPECTED_HEADER)).alias("header_ok"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & (strip_trailing_cr(line) == ""), 1)).alias("blank_lines"),
    )


def _null_if_empty(c: Column) -> Column:
    return F.when(c != "", c)


def typed_from_fields(classified: DataFrame) -> DataFrame:
    """Typed event rows from the fields of ``ok`` lines (every number there is valid)."""
    f = F.col("fields")

    def text(pos: int) -> Column:
        return _null_if_empty(_field(f, pos))

    return classified.select(
        parse_event_time(text(1)).alias("event_time"),
        text(2).alias("event_type"),
        text(3).cast(T.LongType()).alias("product_id"),
        text(4).cast(T.LongType()).alias("category_id"),
        text(5).alias("category_code"),
        text(6).alias("brand"),
        text(7).cast(T.DoubleType()).alias("price"),
        text(8).cast(T.LongType()).alias("user_id"),
        text(9).alias("user_session"),
    )


def quarantine_ingest(
    spark: SparkSession, input_path: str, events_path: str, quarantine_path: str
) -> DataFrame:
    """Ingest the CSV files under ``input_path`` keeping only ``ok`` lines.

    Typed rows go to ``events_path`` and every rejected line (``short``, ``long``, ``bad_time``,
    ``bad_number``) to ``quarantine_path`` as ``(file_name, line_no, line, reason)``; headers and
    blank lines are dropped. Both outputs are replaced. Returns the quarantine table.
    """
    for out in (events_path, quarantine_path):
        check_output_location(input_path, out)
    numbered = read_numbered_lines(spark, input_path).withColumn(
        "file_name", relative_name(F.col("file_path"), input_path)
    )
    # Each output reads the files itself and keeps only the columns that it writes.
    classified = classify_lines(numbered.withColumnRenamed("line", "text"))
    typed_from_fields(classified.where(F.col("status") == "ok")).write.mode("overwrite").parquet(events_path)
    rejected = classified.where(~F.col("status").isin("ok", "header", "blank")).select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")
    )
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def quarantine_outputs(base: str) -> tuple[str, str]:
    """Default event-table and quarantine-table locations under ``base``."""
    return os.path.join(base, "events.parquet"), os.path.join(base, "quarantine.parquet")


# DuckDB statements of the same checks over a table named raw_event_lines, used in tests.
_DUCK_TEXT = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_DUCK_FIELDS = (
    f"list_transform(regexp_extract_all(',' || ({_DUCK_TEXT}), "
    "',(\"([^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda x: CASE WHEN length(x) >= 2 AND prefix(x, '\"') AND suffix(x, '\"') "
    "THEN replace(x[2:length(x) - 1], '\"\"', '\"') ELSE x END)"
)
LINE_STATUS_DUCKDB = f"""
WITH t AS (SELECT line_id, file_name, line_no, {_DUCK_TEXT} AS text, {_DUCK_FIELDS} AS f
           FROM raw_event_lines)
SELECT line_id, file_name, line_no,
  CASE WHEN line_no = 1 THEN 'header'
       WHEN text = '' THEN 'blank'
       WHEN len(f) < 9 THEN 'short'
       WHEN len(f) > 9 THEN 'long'
       WHEN f[1] <> '' AND NOT (regexp_full_match(f[1],
            '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC')
            AND try_strptime(left(f[1], 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'
       WHEN (f[3] <> '' AND (NOT regexp_full_match(f[3], '-?[0-9]+') OR try_cast(f[3] AS BIGINT) IS NULL))
         OR (f[4] <> '' AND (NOT regexp_full_match(f[4], '-?[0-9]+') OR try_cast(f[4] AS BIGINT) IS NULL))
         OR (f[8] <> '' AND (NOT regexp_full_match(f[8], '-?[0-9]+') OR try_cast(f[8] AS BIGINT) IS NULL))
         OR (f[7] <> '' AND NOT regexp_full_match(f[7], '-?[0-9]+(\\.[0-9]+)?')) THEN 'bad_number'
       ELSE 'ok' END AS status
FROM t
"""

FILE_HEADER_AUDIT_DUCKDB = f"""
SELECT file_name,
  bool_or(line_no = 1 AND prefix(line, chr(65279))) AS has_bom,
  bool_or(line_no = 1 AND suffix(line, chr(13))) AS crlf,
  bool_or(line_no = 1 AND regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '')
          = '{EXPECTED_HEADER}') AS header_ok,
  count(*) FILTER (WHERE line_no > 1) AS data_lines,
  count(*) FILTER (WHERE line_no > 1 AND ({_DUCK_TEXT}) = '') AS blank_lines
FROM raw_event_lines
GROUP BY file_name
"""

QUARANTINED_LINES_DUCKDB = f"""
SELECT s.file_name, s.line_no, {_DUCK_TEXT} AS line, s.status AS reason
FROM ({LINE_STATUS_DUCKDB}) s JOIN raw_event_lines r USING (line_id)
WHERE s.status NOT IN ('ok', 'header', 'blank')
"""
