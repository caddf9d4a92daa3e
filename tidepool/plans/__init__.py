"""The jobs. Each module holds DataFrame-to-DataFrame functions and, for each
job, a ``*_job(spark, data_dir)`` entry that reads the landed tables under
``data_dir`` and returns the job's result."""
