"""Toxicity scoring with a learned lexicon and fuzzy matching for misspellings."""
