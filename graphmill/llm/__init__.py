"""Training-data operators: filtering, deduplicating, mixing and tokenising text corpora."""
