"""Column expressions for parsing raw text, deriving measures and labelling results."""
