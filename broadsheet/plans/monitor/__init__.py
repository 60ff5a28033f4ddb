"""Pipeline monitoring: the statistics topic and daily volumes."""
