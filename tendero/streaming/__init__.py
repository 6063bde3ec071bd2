"""Structured Streaming versions of the sales and review KPIs, restartable from a checkpoint."""
