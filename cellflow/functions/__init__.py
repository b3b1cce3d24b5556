"""Column expressions: decoding, row-key validation and formatting, time slicing."""
