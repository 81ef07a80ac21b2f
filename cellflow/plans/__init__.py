"""Complete jobs. Each ``run_*`` function takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``, performs the job's writes under the shared work folder and
returns the job's result as a DataFrame. The ``*_job`` functions take explicit inputs and outputs
and are what the command line runs."""
