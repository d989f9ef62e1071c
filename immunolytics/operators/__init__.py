"""Reusable DataFrame operators: cleaning steps, dense surrogate keys and statistics."""
