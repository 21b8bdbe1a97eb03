"""ledgerlake: governed monthly banking-statement analytics on Spark.

The library turns a landing zone of delivered text files (bank statements,
charts of accounts, rosters, catalogs and account classifications) into
validated master tables, monthly snapshots, a ledger and sixteen monthly
credit-risk and income measures, using DataFrame and Spark SQL operations.
"""

from ledgerlake.sources.landing import Landing

__all__ = ["Landing"]
