"""Column functions: reply parsing, text helpers, name scoring, PDF helpers."""
