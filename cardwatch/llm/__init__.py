"""Training-data preparation: deduplication, filtering, tokenisation and scoring of document tables."""
