"""triplake: a Spark-native lakehouse for monthly trip-record batches.

Land files, audit them against a column contract, keep an ingestion ledger,
split rows into valid and quarantined sets with reasons, replace batches
idempotently, build a star schema, run data-quality checks, profile tables
and answer demand, geography and revenue questions, all as DataFrame plans.
"""

__version__ = "0.1.0"
