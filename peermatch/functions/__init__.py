"""Column expressions: ids and keys, number formats, and arithmetic on score vectors."""
