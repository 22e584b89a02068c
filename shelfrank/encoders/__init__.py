"""Text encoders that produce L2-normalized embeddings."""
