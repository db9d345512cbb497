"""Jobs: operators bound to a folder of Parquet tables.

Each job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet``, reads what it needs with declared schemas and returns
the result DataFrame.  Jobs that write (publish, append, replace) do so under
the shared checkpoint folder unless told otherwise.
"""
