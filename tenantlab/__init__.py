"""tenantlab: synthetic SaaS data generation, staging and analytics on Spark.

The package builds five related raw tables (accounts, app_users, subscriptions,
payments, usage_events) from a seed, exposes the sampling and defect-injection
steps as DataFrame operators, and runs staging, data-quality and product
analytics jobs over raw tables of that shape.

Layout:

* ``functions``  column expressions: keyed random draws, UTC time text, invented text
* ``operators``  DataFrame -> DataFrame steps: defects, key sampling, ordered prefix
  sums, sessions, merges
* ``sources``    raw-table schemas, readers and writers, and the table generators
* ``plans``      the jobs: billing, subscriptions, usage, quality, staging
* ``streaming``  Structured Streaming jobs over a landed usage log
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
