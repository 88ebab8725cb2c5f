"""Jobs over the business feeds, composed from :mod:`trueledger.operators`.

Each job exists in two forms: a function of DataFrames, and a ``*_query(spark, data_dir)``
wrapper that reads the delivered tables of a data folder (``<data_dir>/<table>.parquet``).
"""
