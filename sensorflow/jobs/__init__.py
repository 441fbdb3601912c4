"""Ready-to-run jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` and returns the job's result DataFrame;
jobs with delivery steps also have a ``*_to`` / ``run_*`` form that writes outputs.
"""
