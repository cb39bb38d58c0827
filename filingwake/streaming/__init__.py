"""Structured Streaming jobs that update tables incrementally as input arrives.

Late data is never dropped, so there is no watermark and state is kept in the output table itself.
Each micro-batch writes only its delta against that table, which makes replays after a restart
idempotent.
"""
