"""Models trained on the stored data as an alternative to the hosted language model."""
