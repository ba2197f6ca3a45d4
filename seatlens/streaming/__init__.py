"""Structured Streaming jobs that incrementally update stored tables.

The feeds deliver late, out-of-order and duplicate rows with unbounded delay, and a dropped login
can make a seat look unused. A watermark would drop late rows, and without one Spark's state
store would grow indefinitely on the executors. These jobs therefore keep their state in stored
tables, partitioned by day or by key, and each micro-batch processes only the affected partitions.

Each micro-batch is idempotent and commits all its tables atomically, so results do not depend
on arrival order, batch boundaries or restarts.
"""
