"""basketlab: grocery basket analytics as Spark jobs.

Reads shop tables (catalog, shoppers, orders, order lines, status log, cart
commands, stored basket predictions and feedback) and answers every question
set-wise, for all users at once, with Spark's own joins, aggregates, windows
and state stores.

Layout:
    sources/    typed reads, CSV quarantine, sinks
    functions/  column expressions (parsing, normalisation, scoring formulas)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs: (spark, base_dir) -> DataFrame
    streaming/  Structured Streaming jobs over the event tables
"""

__version__ = "0.1.0"
