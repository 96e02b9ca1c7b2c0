"""Training-data jobs for text corpora: deduplication, filtering, mixing, packing and sharding."""
