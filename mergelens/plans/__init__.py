"""Ready-made queries, each a function of a session and the folder that holds the input tables.

Where SQL can state a result, a ``*_SQL`` constant beside the query does so in DuckDB's dialect.
The SQL is written for plainness rather than speed, and the tests hold every query against it.
"""
