"""marketlens: marketplace reporting and data-quality jobs on Apache Spark.

The package turns raw order, payment, review, product, seller, customer and
postal-geolocation exports into trusted reports: source profiles and key
checks, cleaned tables, a star schema, monthly KPIs, rankings, a numbered
exception log and a reconciliation of two independently written builds.
Every operator is a function from DataFrames to DataFrames, so Catalyst plans
the whole job and the work is distributed by Spark's shuffles and joins.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
