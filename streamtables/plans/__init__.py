"""Ready-made jobs over a deployment's tables.  Each takes ``(spark, base)``, where
``base`` is the folder holding the tables as Parquet, and returns a DataFrame."""
