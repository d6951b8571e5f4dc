"""Long-running Structured Streaming services.

Every ``start_*`` function starts a service on a ``Deployment``. Functions that take
``(spark, data_dir)`` run a service until it has processed the tables in that folder and return its output.
No service drops late rows, and results are unaffected by batch size or restarts.

Each ``*_sql`` module expresses the results of the corresponding module in plain DuckDB SQL.
"""
