"""Operators that prepare text corpora: languages, duplicates, quality, privacy, tokens, archives, vector search."""
