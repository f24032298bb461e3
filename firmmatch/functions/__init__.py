"""Column expressions: the standardization rules and the Jaro-Winkler similarity."""
