"""Column expressions for text, markup, URLs, JSON, timestamps and object keys."""
