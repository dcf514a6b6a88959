"""Models trained on historical postings that flag items for accountants to review."""
