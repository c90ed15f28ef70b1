"""Jobs: each reads the catalog's tables from a folder, runs operators and writes its tables.

Every job takes ``(spark, folder)`` where ``folder`` holds the input parquet
tables, and returns its result as a DataFrame.  Tables a job writes go under
:func:`trackscope.session.job_root` for that job.
"""
