"""Named jobs of the shop analytics, one module per feed.

Each module holds DataFrame -> DataFrame analytics with the documented
defaults, a ``*_job(spark, base)`` runner per named job that reads the feeds
under a data folder, and (where a result can be stated in plain SQL) the
DuckDB SQL that states it, used by the tests as an independent oracle.
"""
