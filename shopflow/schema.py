"""Column layout of the event data at each stage.

The raw CSV export and the stored event table share nine columns. In the raw form
`event_time` is text such as ``2024-10-01 00:10:16 UTC``; in the stored table it is the parsed
UTC wall clock as TIMESTAMP_NTZ, so day boundaries never depend on a session time zone.
"""

from pyspark.sql import types as T

# The nine event columns, in file order.
EVENT_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

# Schema declared for the raw CSV scan: no inference pass, fields bind by position.
RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Schema of the stored (ingested) event table.
EVENT_SCHEMA = T.StructType(
    [T.StructField("event_time", T.TimestampNTZType())] + list(RAW_EVENT_SCHEMA.fields[1:])
)

# The CSV header the store's export writes.
EXPECTED_HEADER = ",".join(EVENT_COLUMNS)

# One timing log: the seconds each named analysis took.
TIMING_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)
