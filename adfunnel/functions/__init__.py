"""Domain-agnostic column expressions and DataFrame helpers."""
