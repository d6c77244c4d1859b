"""Dataset definitions: cleaned tables, the claims fact, KPI views, histories, masks and reports.

Each dataset has a DataFrame-level builder (input DataFrames in, DataFrame out)
and a ``name(spark, root)`` job that reads the raw tables stored under ``root``.
"""
