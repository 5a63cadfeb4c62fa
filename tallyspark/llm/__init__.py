"""Operators for preparing language-model training data: filtering, de-duplication, mixing, tokens."""
