"""Jobs over a folder of capacity tables: each reads the tables it needs and returns a DataFrame.

Every ``run_*`` function takes ``(spark, root, **parameters)`` where ``root`` is
the folder holding ``<table>.parquet`` for each capacity table.
"""
