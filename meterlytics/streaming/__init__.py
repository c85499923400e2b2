"""Incremental jobs over reading files as they land in a folder.

All jobs use Structured Streaming's file source, whose checkpoint records
which files each micro-batch took, so a stopped job resumes where it left
off and never takes a file twice.  Results are made exactly-once in one of
two ways:

* row outputs go to the Parquet file sink, which commits each batch's files
  through its own log;
* incremental aggregates are written per micro-batch as partial aggregates
  into a folder named by the batch id, overwritten if the batch is replayed
  after a failure, and merged when read.  Late rows of any delay simply
  land in a later partial, so no watermark ever drops them, and no state
  store grows with the number of keys.  Every few batches the partials are
  compacted into one table, so reading stays cheap on a long-running stream.
"""
