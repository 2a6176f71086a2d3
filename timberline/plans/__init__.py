"""Whole jobs: each reads a folder of tables and returns one result DataFrame.

Every job takes ``(spark, tables_dir)``; ``tables_dir`` holds the stored tables
(``harvest_reports.parquet``, ``hpr_files.parquet`` and so on). Jobs that
write files put them in a fresh folder under ``spark.checkpoint.dir``.
"""
