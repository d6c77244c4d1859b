"""Reusable DataFrame operators: dedup by arrival, quality rules, lookups, type-2 history, layout."""
