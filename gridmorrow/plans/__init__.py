"""The named queries and jobs, each a function of a session and a folder of input tables.

All take an optional ``store_dir``. They read the inputs as that store has changed them, and write
into it; without one they use a new store in the cluster's shared folder. Next to each module, a
``*_sql`` module states the same results in DuckDB SQL, which the tests compare them with.
"""
