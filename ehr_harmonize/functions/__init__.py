"""Column expressions and field-name helpers."""
from ehr_harmonize.functions.scalar import (
    composite_id, contains_ci, date_of, days_between, lower_term, null_of, parse_date,
    question_condition, starts_with_any, strip_question_marks, strip_question_prefix, time_of,
)

__all__ = [
    "composite_id", "contains_ci", "date_of", "days_between", "lower_term", "null_of",
    "parse_date", "question_condition", "starts_with_any",
    "strip_question_marks", "strip_question_prefix", "time_of",
]
