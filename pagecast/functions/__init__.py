"""Column expressions: the message codec, event parsing, times and paths."""
