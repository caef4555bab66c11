"""The run clock shared by every job.

A run reads the clock once: ``as_of`` is one zone-free timestamp, and ``today``
is its date. Jobs take it as an argument. Without one they read the session
setting ``clickfold.runClock``, then the environment variable
``CLICKFOLD_RUN_CLOCK``, and without either the time now, in UTC.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

RUN_CLOCK_CONF = "clickfold.runClock"
RUN_CLOCK_VARIABLE = "CLICKFOLD_RUN_CLOCK"


def run_clock(spark: SparkSession, as_of=None):
    if as_of is not None:
        return as_of
    fixed = spark.conf.get(RUN_CLOCK_CONF, None) or os.environ.get(RUN_CLOCK_VARIABLE)
    return fixed or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def clock_time(as_of) -> dt.datetime:
    """The run clock as a Python time, whatever form it was given in."""
    return dt.datetime.fromisoformat(str(as_of)).replace(tzinfo=None)
