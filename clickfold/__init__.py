"""clickfold: incremental click-log rollups on Apache Spark.

A link shortener logs one row per click. clickfold condenses that log into small
counter tables (clicks per link per day, month and year; all-time clicks per link
per browser, operating system, country and referring origin), keeps stable integer
ids for category values, folds new clicks in batch by batch or from a stream, and
handles late clicks, archiving and retention. Everything runs as DataFrame plans.
"""

__version__ = "0.1.0"
