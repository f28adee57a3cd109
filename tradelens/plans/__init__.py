"""Jobs of (spark, root) that read the named tables and return result tables."""
