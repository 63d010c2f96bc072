"""Column-level building blocks: markup removal, normalization, tokenizing, stemming."""
