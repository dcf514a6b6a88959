"""Jobs that update a stored table incrementally instead of rebuilding it. Each is idempotent and safe to interrupt."""
