"""Exact and approximate vector search, including cell-based, persisted-index and compressed-vector search."""
