"""Retail store-site analytics and product auctions on Spark DataFrames.

Subpackages:

- ``sources``: read the source tables with their declared schemas.
- ``functions``: small column helpers (money, time, guarded broadcasts, lineage cuts).
- ``operators``: the DataFrame transformations (retail, auction, bidding, audits, ingest).
- ``plans``: complete jobs that read a table folder and return or write results.
- ``streaming``: the same jobs over Structured Streaming sources.
"""
