"""Structured Streaming jobs: sealing arriving records and opening arriving
sealed rows, restartable from a checkpoint."""
