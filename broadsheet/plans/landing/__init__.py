"""Landing, inventory and archival of pages in the bucket."""
