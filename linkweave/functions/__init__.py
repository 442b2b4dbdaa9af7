"""Column expressions for JSON Lines, titles and vectors."""
