"""Structured Streaming jobs that keep staging and rollups current as workbooks land."""
