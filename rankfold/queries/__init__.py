"""Predefined queries over a directory of raw tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
``out_dir`` and reuse any complete tables already there. If it is omitted, they start from an empty
temporary directory under ``spark.checkpoint.dir`` that exists for the lifetime of the application.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used as a reference in tests.
"""
