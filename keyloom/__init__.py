"""keyloom: keyed loads of Parquet data into document and wide-column tables, on Spark.

The library turns Parquet batches into
  * a document table (one row per ``_id``) merged under replace, skip, upsert,
    append or recreate rules, with keyword / standard / n-gram term tables, and
  * a cell table ``(row_key, family, qualifier, value)`` where the latest put wins,
plus the Parquet, catalog and nested-type reads and writes around them and the
reports a data team runs over the raw search log that feeds such loads.

Everything is expressed with DataFrame operators so Catalyst can prune, push
down and plan the shuffles; Python runs inside tasks only where Spark has no
built-in (Unicode normalisation, Parquet footers).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
