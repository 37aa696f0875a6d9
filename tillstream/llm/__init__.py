"""Operators that turn a crawl or a table of documents into training data for language models."""
