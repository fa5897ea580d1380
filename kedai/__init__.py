"""kedai: a retail sales warehouse built as Spark DataFrame jobs.

Raw deliveries (web order JSON files, store CSV exports, customer workbooks and
product catalogues) are validated file by file, loaded into staging, replayed
into versioned dimension histories, joined into a unified sales fact and
aggregated into marts and reports.  Every step is a function from DataFrames
to a DataFrame, so Catalyst plans the whole chain and Spark runs it at scale.
"""

__all__ = ["contracts", "session"]
