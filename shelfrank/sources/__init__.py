"""Readers, writers and storage layouts. Paths may be any URI that Spark can access."""
