"""Structured Streaming jobs that keep the ledger, reconciliation and KPIs current.

None of them sets a watermark: uploads may carry any date and pending events
never expire, so late data is always accepted.  Each micro-batch is written as
one store batch named after the batch id, so a restart from the checkpoint
replays a batch without appending it twice.
"""
