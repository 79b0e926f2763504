"""barwise: daily market bars analytics on Spark.

The library turns vendor bar fetches (or landed raw CSV lines) into clean daily
bars, derives technical indicators per series, loads a small star schema and
answers the analytical, report and dashboard queries over it.  Every stage is a
``DataFrame -> DataFrame`` transformation; I/O lives at the edges
(``barwise.sources``) and whole jobs live in ``barwise.plans``.
"""

__all__ = ["config", "schemas"]
