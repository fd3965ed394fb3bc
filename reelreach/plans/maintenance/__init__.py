"""Incremental, idempotent batch updates to stored tables."""
