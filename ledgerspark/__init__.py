"""ledgerspark: household-ledger analytics as Spark DataFrame jobs.

The package turns bank statements and a bank change feed into one
transaction ledger, categorises it with rules and a learned text model,
applies user corrections in bulk, detects recurring payments and computes
cash-flow reports, alerts and a health score for every account holder at
once.

Layout:

- ``sources``    readers that turn stored tables, statement files and feed
                 pages into typed DataFrames.
- ``functions``  column expressions shared by many operators (merchant key,
                 keyword tests, rounding).
- ``operators``  DataFrame-in / DataFrame-out transformations.
- ``plans``      end-to-end jobs that read tables, compose operators and
                 write results.
- ``streaming``  Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
