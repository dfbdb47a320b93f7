"""Entry points that run each job and report on a data folder, all with the signature ``(spark, data_dir)``.

A query that needs tables creates them in a new scratch folder, so it never modifies its input. Each
module has a matching ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""
