"""Reusable DataFrame operators: enrichment, relational reports, validation, merges, graphs and log parsing."""
