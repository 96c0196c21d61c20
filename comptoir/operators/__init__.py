"""Domain-agnostic DataFrame operators: skew-resistant joins, global ordering, run detection and pair counts."""
