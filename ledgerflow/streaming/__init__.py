"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch to a folder named by its batch id, replacing whatever a stopped
attempt of the same batch left there; a restart from the checkpoint therefore
neither loses nor repeats rows.
"""
