"""Column-level building blocks: nested flattening, sentinels, calendar parts, renames."""
