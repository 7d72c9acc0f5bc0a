"""Operators that turn raw web text into training data: filters, deduplication, tokens and archives."""
