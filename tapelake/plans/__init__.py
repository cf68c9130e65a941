"""Named queries over a directory of input tables. Each takes ``(spark, data_dir)``.

A plan wires inputs to operators, jobs or streams and returns a DataFrame. Plans that write data
create a new lake in the session's shared directory and return the data read back from it.

``sql/`` contains DuckDB reference queries for most plans, and the tests compare their results.
"""
