"""Predefined queries over a folder of lending tables, each with the signature ``(spark, data_dir)``.

Queries that write output use a new scratch folder under the session's checkpoint directory. Each module
has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
