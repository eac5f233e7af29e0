"""Structured Streaming jobs over a log folder.

Each job reads the log with the declared envelope schema, keeps its progress in
a checkpoint, and writes its results through an exactly-once sink: the file
sink, or ``foreachBatch`` writing each micro-batch to a folder named by its
batch id, which a retried batch replaces. A stopped job restarted on the same
checkpoint continues where it stopped, without repeating or losing input.
"""
