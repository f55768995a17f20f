"""Property tests: CSV field splitting against Python's csv module, time parsing against strptime."""

import csv
import io
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.functions import parse_event_time
from shopflow.functions.csv_line import csv_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\\xé☃1-.')), max_size=8)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _write_line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=11), min_size=1, max_size=60))
def test_csv_fields_match_python_csv(spark, rows):
    lines = [_write_line(r) for r in rows]
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    got = [list(r[0]) for r in df.select(csv_fields(df["line"])).collect()]
    assert got == [next(csv.reader([line])) if line else [""] for line in lines]


_EXACT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC")


def _python_parse(text):
    if text is None or len(text) != 23 or not _EXACT.fullmatch(text) or not text.isascii():
        return None
    try:
        return datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


TIME_TEXT = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s, suffix: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{suffix}",
        st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from([" UTC", " UTC ", "", " utc", "Z", " UTC\n"]),
    ),
    st.text(max_size=25),
    st.none(),
)


@SETTINGS
@given(st.lists(TIME_TEXT, min_size=1, max_size=80))
def test_parse_event_time_matches_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [_python_parse(t) for t in texts]
