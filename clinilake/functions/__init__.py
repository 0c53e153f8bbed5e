"""Column expressions shared by the operators: typing, lenient parsing, concept
lookups and term matching.  All are built-in Spark expressions, so they stay in
whole-stage code generation."""
