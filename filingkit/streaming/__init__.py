"""Structured Streaming versions of the feed and mirror jobs.

Stored tables are read as file streams.  Stateless jobs write each
micro-batch with ``foreachBatch`` into a folder named by its batch id (a
replayed batch overwrites its own folder), so restarts from the checkpoint
neither lose nor repeat rows.  Counting jobs keep their running state in the
checkpoint (streaming aggregation) and publish each batch's state as a new
table version.  No watermark is used: late documents count like any other.
"""
