"""Article extraction from pages: text blocks, model replies, extractors and quality metrics."""
