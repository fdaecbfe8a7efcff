"""Column-level functions (dates, classes, text, JSON, labels) built from Spark built-ins."""
