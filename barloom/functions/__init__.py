"""Column expressions composed of Spark built-ins. None of them raises on invalid data, even in ANSI mode."""
