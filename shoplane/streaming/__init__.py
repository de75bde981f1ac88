"""Streaming forms of the warehouse jobs (Structured Streaming over the landed feed folders).

Sources are file streams over the feed folders (a Kafka source plugs in the same way: every
job only needs ``offset``, ``arrival_time`` and ``value`` columns). Every query has a checkpoint
location, so a restart resumes from the saved offsets; sinks are the exactly-once file sink or
``foreachBatch`` writers that replace only their own batch's output.
"""
