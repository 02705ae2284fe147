"""Column expressions shared by the operators: field splitting, identifier
rules and time keys.  Each function returns a ``Column`` built only from
Spark's built-in functions, so it runs inside whole-stage code generation."""
