"""Data quality controls that report missing, malformed, unmapped or unbalanced data in a close."""
