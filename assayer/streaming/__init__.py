"""Incremental and streaming jobs: load merges, the stateful expiry stream,
hourly health streams and the load monitor."""
