"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of the standard tables.

Queries whose jobs write files use a new scratch directory under the session's shared directory. The
``sql`` directory next to each group of queries holds independent reference implementations in DuckDB SQL.
"""
