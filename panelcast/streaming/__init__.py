"""Jobs that incrementally update tables as rows arrive.

Late swipes and forecasts are always processed, so there are no watermarks. Every write is idempotent:
replaying a batch after a restart gives the same result as processing it once.
"""
