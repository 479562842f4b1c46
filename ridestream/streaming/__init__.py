"""Streaming forms of the questions: late split, micro-batch steps, windows and sinks."""
