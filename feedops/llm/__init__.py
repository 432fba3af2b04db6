"""Prepare text for training language models: filter, deduplicate, fingerprint, search, tokenize and pack it.

Each module defines one DataFrame operator, followed by the job that applies it to a directory of tables.
Nothing else in the library imports this package.
"""
