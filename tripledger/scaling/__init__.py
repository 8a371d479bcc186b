"""Domain-independent utilities for processing large tables and skewed keys."""
