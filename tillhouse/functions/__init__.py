"""Row-level expressions. All use Spark built-in functions and support both batch and streaming DataFrames."""
