"""Structured Streaming jobs.  Each micro-batch runs the same DataFrame operators as the
batch queries and writes its reduced result to its own batch folder (see
:mod:`changeflow.sinks.batch_store`), so restarts and repeated batches are safe.
No watermark is set anywhere: late changes must never be dropped."""
