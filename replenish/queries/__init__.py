"""Entry points for all reports and jobs. Each takes a SparkSession and a folder of Parquet tables.

Queries that write output also accept ``out_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. The ``sql`` folder holds reference SQL to cross-check the exact queries.
"""
