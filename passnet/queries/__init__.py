"""Predefined queries over a dataset folder (see ``passnet.sources.dataset``).

Each query is a function of ``(spark, data_dir)``. Queries that run a load write to a new scratch folder and
never modify the dataset. A constant ending in ``_SQL`` is the DuckDB equivalent of the query above it,
written against views named after the tables. The tests compare the two results.
"""
