"""General-purpose DataFrame operators that Spark does not provide, designed to tolerate key skew."""
