"""Column expressions for text, numbers, timestamps, CSV cells and deterministic random values."""
