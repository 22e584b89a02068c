"""Lightweight models trained on reviews and their embeddings."""
