"""Built-in jobs and reports over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They never modify ``data_dir``. Jobs write any state or output to a new directory under ``spark.checkpoint.dir``,
so they act as dry runs; ``feedsift.plans`` runs the same jobs against persistent state.

Where a result can be expressed in plain SQL, a reference query follows the function as a constant. It is written for
DuckDB, favouring clarity over performance, and the tests compare the two results.
"""
