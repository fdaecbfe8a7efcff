"""issuelens: issue-tracker analytics on Spark.

Collects repository and issue records, ingests nested JSON landing files in
batch or with Structured Streaming, derives resolution times and classes,
profiles them, and trains and applies a TF-IDF + logistic-regression model of
how long an issue takes to close. Everything runs as DataFrame, Spark SQL and
MLlib jobs.
"""

__version__ = "0.1.0"
