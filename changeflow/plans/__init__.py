"""Query plans: each function takes ``(spark, base_dir, **params)`` and returns a DataFrame.

``base_dir`` is a folder holding the landed tables as ``<name>.parquet``.  The
functions only compose operators; they hold no logic of their own beyond
choosing parameters and output columns.
"""
