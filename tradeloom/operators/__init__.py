"""Domain-agnostic DataFrame operators that return exact results even when keys are heavily skewed."""
