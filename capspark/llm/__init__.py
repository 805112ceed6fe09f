"""Training-data preparation: deduplication, filtering, mixing and packing of text corpora."""
