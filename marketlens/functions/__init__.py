"""Column expressions using Spark's built-in functions, independent of the session time zone and ANSI mode."""
