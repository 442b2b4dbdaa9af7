"""Jobs that read their inputs from a root directory, compose operators and return a DataFrame.

Jobs that write datasets take a ``workspace`` directory, defaulting to a new directory in the shared
scratch space. A job module's companion ``*_sql.py`` defines the equivalent queries in DuckDB SQL.
"""
