"""Readers for the raw documents, the quote feed and the warehouse, and the table sinks."""
