"""Column expressions for keys, dates, ids and means, using only built-in Spark functions."""
