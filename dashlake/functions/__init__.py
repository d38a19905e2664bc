"""Column-level building blocks: arithmetic, calendar and text helpers."""
