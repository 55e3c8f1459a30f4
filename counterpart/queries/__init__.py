"""Predefined jobs for one migration: accounts, ledger postings, a product catalogue and file exports.

Each job takes ``(spark, data_dir)``, reads the tables defined in :mod:`counterpart.queries.tables`
and returns a DataFrame. Each ``*_sql`` module reproduces its sibling module's results in DuckDB SQL as an
independent check.
"""
