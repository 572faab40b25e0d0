"""Tokenisation, token id storage and detokenisation."""
