"""quarterdeck: quarterly bank-filing analytics on Apache Spark.

Ingests a paged JSON source and landed JSON files, refines raw filings into
typed, deduplicated silver and metric-bearing gold tables, measures data
quality, and reports per-quarter bank metrics. Every operator is a
DataFrame -> DataFrame (or Column -> Column) function.
"""

__version__ = "0.1.0"
