"""The analytical questions, each a function from tables to a table."""
