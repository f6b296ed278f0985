"""Streaming jobs that ingest extracts and change feeds as their files land."""
