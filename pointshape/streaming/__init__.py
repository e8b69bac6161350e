"""Structured Streaming jobs that keep the curated, merged and scored tables current.

Every job reads its input as a file stream, writes through a sink that records committed
micro-batches (the file sink's metadata log, or batch-numbered folders from
``foreachBatch``), and keeps its progress in a checkpoint, so a stopped job resumes where
it left off without losing or repeating data.  Tables keyed by point are kept as
append-only logs of candidate versions; reading a table picks the winning version per key
(merge on read), which makes replays and late arrivals harmless.
"""
