"""Ready-to-run jobs over a folder of the platform's Parquet tables.

Each function takes ``(spark, folder)``, reads the tables it needs from the folder
and returns the result DataFrame of one job, with the business parameters of the
standard daily reports as keyword defaults.
"""
