"""The HR hiring flow expressed with stratum's operators.

Every function here takes ``(spark, folder)``: ``folder`` holds one Parquet
table per name (``raw_hires.parquet``, ``current_hires.parquet``, ...). Each
returns a lazy DataFrame. Functions whose work is a job (ingest, refine,
publish, checks) run it against a fresh warehouse below the session's shared
scratch folder and return what the job wrote.
"""
