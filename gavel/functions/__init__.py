"""Column-expression helpers. Every helper returns a Spark Column built from
built-in functions, so it runs inside whole-stage code generation."""
