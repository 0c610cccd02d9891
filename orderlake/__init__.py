"""orderlake: an order-revenue lakehouse pipeline on Apache Spark.

Raw orders arrive as daily typed batch files, as CSV exports and as a feed of
newline-delimited JSON files. The package loads them into bronze tables,
enriches them into silver tables (amount, UTC date and hour, product
category), enforces data-quality checks and drop rules, and publishes gold
revenue tables. Every transform is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch jobs and Structured Streaming.

Subpackages:

- ``functions``: column expressions (amount, UTC date/hour, category, JSON kinds).
- ``sources``: readers for the batch files, the CSV export lines and the JSON feed.
- ``operators``: enrichment, quality rules, gold aggregates and reports.
- ``plans``: runnable jobs (the batch ETL run and one job per report).
- ``streaming``: the incremental feed pipeline (bronze, silver, gold refresh).
"""

__version__ = "0.1.0"
