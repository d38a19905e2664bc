"""File streams with restartable progress and keyed merges."""
