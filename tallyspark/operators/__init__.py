"""Relational operators: DataFrame in, DataFrame out, built from Spark expressions only."""
