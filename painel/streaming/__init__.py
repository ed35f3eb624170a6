"""Continuous ingestion of landed report files."""
