"""saaspulse: product analytics for a B2B project-management product, built on Spark.

The package turns five raw tables (accounts, users, projects, tasks and product
events) into cleaned, enriched and aggregated DataFrames: weekly engagement,
week-4 cohort retention, task productivity, an executive scorecard, late-data
measures and data-quality checks. Every operator is a ``DataFrame -> DataFrame``
function made of Spark's own column expressions, so Catalyst plans the work and
the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
