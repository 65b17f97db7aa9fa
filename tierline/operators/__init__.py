"""Table-agnostic DataFrame operators that handle skewed keys."""
