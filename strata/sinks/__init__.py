"""Writers for tables, text reports and relational databases."""
