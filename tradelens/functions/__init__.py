"""Column-level building blocks: parsing, keyed draws, text encoding and metrics."""
