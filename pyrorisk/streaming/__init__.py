"""Incremental versions of the table jobs on Structured Streaming.

Each stream job reads landed files as they arrive, keeps its progress and state in
a checkpoint folder, and writes every micro-batch to a batch log (one folder per
batch id, overwritten on replay, so a restart never counts a batch twice). The
current table is a keyed view over that log.
"""
