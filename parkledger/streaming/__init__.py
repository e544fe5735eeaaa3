"""Structured Streaming versions of the ingest, merge and report jobs.

Every stream keeps its progress and state in a checkpoint folder, so a
stopped job restarts where it left off. Outputs are written per micro-batch
in a way that repeating a batch (after a failure between writing and
committing) replaces what that batch wrote instead of adding to it.
"""
