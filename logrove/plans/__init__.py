"""Predefined queries and jobs over a directory of exported tables (see ``logrove.sources.dataset``).

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write use a scratch directory
under ``spark.checkpoint.dir`` and never modify ``data_dir``. Plans that can be expressed in SQL have a
reference query of the same name in ``sql/``, and the tests compare the two results.
"""
