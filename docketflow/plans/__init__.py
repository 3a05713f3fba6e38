"""Queries over a data directory: functions of ``(spark, data_dir)`` that write no output table.

Most queries have an equivalent in plain DuckDB SQL, which is not optimized for scale. It serves as
an independent reference implementation, and the tests compare the two results.
"""
