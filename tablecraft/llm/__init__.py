"""Training-data operators: archives, search, near-duplicates, packing, mixing, extraction and models."""
