"""Table storage, write modes, and the audit log that records every load."""
