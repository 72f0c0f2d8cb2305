"""tidemark: e-commerce behaviour analytics and risk control on Spark.

Batch jobs and Structured Streaming jobs over seven shop feeds (behaviour,
access log, app marketing, ad clicks, logins, orders and payment receipts):
trending items and pages, page views and unique visitors, marketing and ad
statistics, click-fraud blacklists, login attack detection, order payment
timeouts and payment reconciliation.
"""

__version__ = "0.1.0"
