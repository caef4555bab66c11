"""Declared schemas of the raw log and of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

CLICK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
        T.StructField("urlid", T.LongType(), True),
        T.StructField("urluserid", T.IntegerType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("browser", T.StringType(), True),
        T.StructField("os", T.StringType(), True),
        T.StructField("referer", T.StringType(), True),
    ]
)
CLICK_COLUMNS = [f.name for f in CLICK_SCHEMA.fields]

# Time counters: type 1 day, 2 month, 3 year; date is the first day of the bucket.
TIME_COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("userid", T.IntegerType(), False),
        T.StructField("urlid", T.LongType(), False),
        T.StructField("type", T.IntegerType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("clicks", T.LongType(), False),
    ]
)
TIME_COLUMNS = [f.name for f in TIME_COUNTER_SCHEMA.fields]
TIME_KEY = ["urlid", "type", "date"]
DAY, MONTH, YEAR = 1, 2, 3

# All four category counter tables in one long table, told apart by dim.
CATEGORY_COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("dim", T.StringType(), False),
        T.StructField("userid", T.IntegerType(), False),
        T.StructField("urlid", T.LongType(), False),
        T.StructField("catid", T.IntegerType(), False),
        T.StructField("clicks", T.LongType(), False),
    ]
)
CATEGORY_COLUMNS = [f.name for f in CATEGORY_COUNTER_SCHEMA.fields]
CATEGORY_KEY = ["dim", "urlid", "catid"]

# All four dictionaries in one long table, told apart by dim.
DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("dim", T.StringType(), False),
        T.StructField("id", T.IntegerType(), False),
        T.StructField("name", T.StringType(), True),
    ]
)
DICTIONARY_COLUMNS = [f.name for f in DICTIONARY_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("last_statid", T.LongType(), False),
        T.StructField("date", T.TimestampNTZType(), False),
        T.StructField("errors", T.ShortType(), False),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]
