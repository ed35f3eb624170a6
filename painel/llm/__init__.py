"""Operators for preparing text, page, chat and vector corpora for model training."""
