"""Load landing zone data into the raw tables and quarantine invalid input."""
