"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

Rows and files arrive days late, and some have the wrong year, so no job uses a watermark, which
would drop them. Jobs with low-cardinality keys use Spark's state store. The others keep their state
in the output table and rewrite only the days affected by a batch, so that memory use doesn't grow
with history.
"""
