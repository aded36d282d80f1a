"""Structured Streaming versions of the ingest, revision and scoring jobs.

Every stream keeps its progress and state in a checkpoint folder, so a job
that is stopped (or loses executors) resumes where it committed.  Sinks are
exactly-once: the file sink's commit log, or ``foreachBatch`` writing each
micro-batch to a folder named after its batch id (a replayed batch
overwrites its own folder and nothing else).
"""
