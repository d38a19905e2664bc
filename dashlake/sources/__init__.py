"""Reading raw tables and files; writing and merging tables."""
