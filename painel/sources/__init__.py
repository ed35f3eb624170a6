"""Readers for the stored tables and landed report files."""
