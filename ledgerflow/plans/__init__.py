"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table name (``raw_transactions``,
``late_transactions``, ``account_registry``, ``merchant_registry``,
``location_registry``). Jobs that write outputs put them in a new folder
under the session's checkpoint folder.
"""
