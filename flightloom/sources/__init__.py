"""Source readers. Each declares its schema and returns the same columns for raw files and tables."""
