"""Column expressions for text preprocessing, lenient value parsing, formatting and seeded random sampling."""
