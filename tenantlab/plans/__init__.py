"""Jobs over raw tables. Each job has a core taking DataFrames and a
``*_job(spark, root)`` form that reads the raw tables stored under ``root``."""
