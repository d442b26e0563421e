"""Reusable DataFrame operators: quality rules, change apply, deduplication,
review classification, nesting and sampling."""
