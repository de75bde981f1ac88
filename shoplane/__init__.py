"""shoplane: a real-time e-commerce warehouse on Spark.

The library turns two raw feeds of an online shop -- the behaviour log of its apps and the
change feed of its order database -- into current-state dimension tables, detail facts and
event-time summaries. Every job is a function from DataFrames to DataFrames, so the same plan
runs in batch over landed Parquet feeds and, through :mod:`shoplane.streaming`, as a
Structured Streaming query that resumes from its checkpoint.

Layout:

* :mod:`shoplane.sources`   -- reading and validating raw feeds, and the sinks.
* :mod:`shoplane.functions` -- column-level helpers: business time, money, text.
* :mod:`shoplane.operators` -- reusable relational operators (selection, joins, keyed
  sequence logic, tumbling-window aggregation).
* :mod:`shoplane.plans`     -- the warehouse jobs themselves, one function per output table.
* :mod:`shoplane.streaming` -- streaming forms of the jobs and the checkpointed chain.
"""

__version__ = "0.1.0"
