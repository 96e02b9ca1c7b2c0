"""Structured Streaming jobs: trip records, corrections and landed CSV files as they arrive.

Every job keeps its progress (and any state) in a checkpoint folder given by
the caller, so a stop and a restart with the same folders neither skips nor
repeats input.
"""
