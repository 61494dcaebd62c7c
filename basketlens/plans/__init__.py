"""Jobs: each reads the landed tables from a data folder, runs one report
or workflow end to end, and returns its result as a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables
as ``<name>.parquet``; jobs that save files write under the session's
working folder (see :mod:`basketlens.session`).
"""
