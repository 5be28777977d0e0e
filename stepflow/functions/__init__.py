"""Row-level column expressions and small executor-side helpers."""
