"""Preparing text for training language models.

Each module holds one operator over DataFrames of documents, pages or
conversations: quality rules, near-duplicates, secret scans, personal data,
fingerprints, URL filters, mixing, classification, tokenizing and chat
formatting. Nothing outside this subpackage imports it.
"""
