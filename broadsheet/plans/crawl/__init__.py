"""Crawl analysis: links, reachability, fetch health and page change history."""
