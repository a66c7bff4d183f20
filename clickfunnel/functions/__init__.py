"""Column expressions: log fields, event tokens, times, path encodings and step tests."""
