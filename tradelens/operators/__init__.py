"""Relational operators: joins, grouped aggregates, grouping sets, upserts and seeded splits."""
