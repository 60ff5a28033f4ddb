"""Loading, maintaining and querying the news table."""
