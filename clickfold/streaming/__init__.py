"""Structured Streaming jobs that keep rollups current as click files arrive.

Each job reads click files under the declared schema and handles every
micro-batch in ``foreachBatch``. State lives in stored, versioned tables, not
in the stream's state store: a batch first drops ids already written by earlier
batches (looked up only in the batch's id range), then merges into the stored
counters and commits a new version tagged with the batch id. A batch that is
run again after a restart finds its version committed and changes nothing.
No event-time watermark is used, so late clicks of any age are counted.
"""
