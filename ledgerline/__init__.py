"""Order, stock and workforce data jobs on Spark.

The package turns single-row business routines (lookups, order reports,
salary statistics, hiring and pay rules, audit triggers) into set-based
Spark jobs over whole tables of requests and change feeds.

Layout:
    sources/    typed table reads, the call feed, INSERT-dump ingestion
    functions/  column expressions shared by the jobs (pay rule, text formats)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs taking (spark, data_dir)
    streaming/  Structured Streaming versions of the feed-driven jobs
"""

__all__ = ["session"]
