"""Pseudonymise PII by replacing it with realistic surrogates."""
