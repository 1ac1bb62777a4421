"""Named jobs over the input tables. Each ``*_job(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one Parquet dataset per table) and returns its result as a DataFrame; jobs with side
outputs write them below the session's checkpoint folder. Parameterised cores sit beside each job.
"""
