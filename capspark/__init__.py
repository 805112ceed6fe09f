"""capspark: infrastructure capacity analytics on Spark.

From a server inventory and a ledger of signed CPU, RAM and storage changes the
library computes utilization, headroom, alerts and daily trends, ingests change
files and form requests into the ledger, reconciles announced changes against
inventory, and maintains the ledger (backup, migration, compaction).  Every job
is a DataFrame plan built from Spark's own operators.
"""
