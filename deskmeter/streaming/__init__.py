"""Structured Streaming jobs that incrementally maintain stored tables.

Rows can arrive months late and must not be dropped, so no job uses a watermark. Results that reduce to one small
value per ticket use Spark's built-in aggregation state. Order-dependent results store their input in a log partitioned
by day and their summaries in tables sorted by ticket, so each micro-batch reads only the affected days and tickets.
In both cases the result is independent of arrival order and batch boundaries, and a job restarted with the same
`store` resumes from its checkpoint.
"""
