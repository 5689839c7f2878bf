"""Decision tree classification with Spark MLlib for DataFrames with ``label`` and ``features`` columns."""
