"""Column-level building blocks: text, numbers, hashing and stemming."""
