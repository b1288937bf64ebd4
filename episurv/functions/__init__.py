"""Column expressions. Malformed values return null instead of raising, whether or not ANSI mode is enabled."""
