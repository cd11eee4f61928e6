"""Column expressions: business rules, parsing, time arithmetic and geometry."""
