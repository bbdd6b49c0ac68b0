"""Business jobs: funnels, activation, invoicing, fraud, dimensions and loads.

Each module holds pure DataFrame functions plus ``*_job(spark, tables_dir)``
entry points that read the source tables from a folder of Parquet files.
"""
