"""Structured Streaming jobs over event records.

Every job is checkpointed, so a restart resumes from the last committed micro-batch:
file sinks commit through their metadata log, and ``foreachBatch`` writers are written
so that replaying a batch id gives the same result.
"""
