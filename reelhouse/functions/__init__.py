"""Column-level functions: comparison keys, parsing and classification."""

from reelhouse.functions.text import (
    fold,
    fold_sql,
    clean_country,
    leading_double,
    leading_number,
    parse_added_date,
)
from reelhouse.functions.classify import (
    DURATION_LABELS,
    classify_duration,
    classify_duration_sql,
    register_functions,
)

__all__ = [
    "fold",
    "fold_sql",
    "clean_country",
    "leading_double",
    "leading_number",
    "parse_added_date",
    "DURATION_LABELS",
    "classify_duration",
    "classify_duration_sql",
    "register_functions",
]
