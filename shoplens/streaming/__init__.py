"""Streaming rollups kept current as rows arrive, with exactly-once restarts."""
