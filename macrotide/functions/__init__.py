"""Column expressions composed of Spark built-in functions, independent of ANSI mode and the session time zone."""
