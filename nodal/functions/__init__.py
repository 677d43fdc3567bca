"""Column helpers: market time, value parsing, record splitting and distributed ordering."""
