"""Structured Streaming jobs over the product event stream.

Late events are never dropped: there is no watermark, and a late event updates
the week in which it happened. Results are kept in week-partitioned Parquet
tables; each micro-batch rewrites only the weeks it touches. Progress and
aggregation state live in the checkpoint folder, so a stopped query resumes
from its last committed batch with no loss and no double count.
"""
