"""Jobs that read and write storage: ingestion, embedding, table maintenance and recommendation."""
