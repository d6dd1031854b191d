"""Structured Streaming jobs and batch-merged tables with restartable per-batch change logs."""
