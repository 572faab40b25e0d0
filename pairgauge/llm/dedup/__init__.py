"""Duplicate detection for lines, passages, documents and embeddings."""
