"""Column expressions shared by the operators: tokenizers, weather fields, query words."""

from tallyspark.functions.text import (
    ascii_lower_tokens,
    ascii_term,
    ascii_tokens,
    base_name,
    letter_term,
    letter_terms,
    letter_tokens,
    query_words,
    strip_white,
)
from tallyspark.functions.weather import (
    is_valid_record,
    line_body,
    quarantine_reason,
    weather_fields,
)

__all__ = [
    "ascii_lower_tokens", "ascii_term", "ascii_tokens", "base_name", "letter_term", "letter_terms", "letter_tokens", "query_words",
    "strip_white", "is_valid_record", "line_body", "quarantine_reason", "weather_fields",
]
