"""Reusable DataFrame operators: board mappings, keyed de-duplication, anti-joins,
exact and approximate vector top-k, skill overlap."""
