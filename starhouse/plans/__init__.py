"""The warehouse built from the operators: silver cleaning, the gold star
schema, checks, reports, analytics, incremental merges and load jobs.

Each query exists at two levels: a function over DataFrames (what a load or a
test composes) and a job of ``(spark, folder)`` that reads the raw tables of
``folder`` and returns the result DataFrame without collecting it.
"""
