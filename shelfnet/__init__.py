"""shelfnet: Spark analytics over library telecommunications-subsidy data.

The package joins the subsidy extract (commitments per recipient and line
item, disbursements, line-item purposes, category-2 budgets) with the yearly
public-library survey (administrative entities and outlets), resolves
recipients to survey outlets, and produces the cost, speed, participation and
reconciliation reports built on top of them.

Layout:
    sources    declared schemas, table readers, ingest jobs and sinks
    functions  column expressions (parsing, speeds, classifications, text, geo)
    operators  reusable DataFrame operators (latest rows, joins, pivots, ...)
    plans      the report and matching jobs, one function per query
    streaming  incremental jobs on Structured Streaming
"""

__all__ = ["session"]
