"""Column expressions. Each returns a native Spark ``Column``, so it runs inside
whole-stage code generation with no Python in the row path."""
