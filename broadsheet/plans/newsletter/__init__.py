"""Newsletter article selection, issue generation and validation of model output."""
