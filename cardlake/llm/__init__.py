"""Preparation of text collections for training language models.

Each module holds one operator over DataFrames: mixing, packing, sharding,
counting tokens, scoring quality, joining near copies, finding secrets and
personal data, and searching vectors.  ``jobs`` applies them to whole tables.
"""
