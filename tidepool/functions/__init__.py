"""Column expressions: strict parsers, time keys, packed attributes, field
cleaning and the bitmap hash. All are built-in Spark functions, so they stay
inside whole-stage code generation."""
