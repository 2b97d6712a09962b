"""Operators for preparing language-model training text: tokenization, filtering, deduplication,
scoring and extraction, each a function over DataFrames of documents or pages."""
