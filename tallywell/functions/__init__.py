"""Row-level and aggregate column expressions used by the operators."""
