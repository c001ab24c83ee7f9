"""shopledger: Spark jobs and DataFrame operators for an online shop's order data.

The package turns raw order, return, sales and revenue-event tables into curated
tables and reports: line pricing and refunds, order totals, margin and return-rate
metrics, sales rankings, data-quality reports, watermarked streaming totals and
seeded synthetic datasets. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans and distributes it.

Layout:

* ``sources``    declared schemas, table loading, CSV and Parquet readers and writers
* ``functions``  column expressions: money rounding, seeded random draws, dates
* ``operators``  relational building blocks and reports
* ``plans``      the named queries over a folder of tables, batch jobs, generators
* ``streaming``  Structured Streaming jobs over revenue events
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
