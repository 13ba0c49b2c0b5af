"""Text helpers that stay inside Spark's JVM expressions.

Comparisons in the catalogue ignore case and accents while spaces still count.
Rather than an ICU collation (which forces sort-based aggregation and cannot be
indexed for substring search), every comparison goes through ``fold``: accented
letters are mapped to their base letter, then the text is lower-cased.
The result is a plain string, so joins run on hash paths and the substring bridge
can index folded n-grams.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Map lower-case accented letters of all scripts to their base letter; list marks to delete.

    The table is derived by rule: a letter, taken in lower case, whose canonical
    decomposition is a letter followed only by combining marks maps to that first letter. The
    combining diacritical marks (U+0300-U+036F) and all marks found in such
    decompositions come last in the source string with no counterpart, so
    ``translate`` deletes them; text stored in decomposed form folds the same way.
    """
    bases: dict[str, str] = {}
    marks = {chr(cp) for cp in range(0x0300, 0x0370)}
    for cp in range(0x00C0, 0x10000):
        ch = chr(cp).lower()
        base, *accents = unicodedata.normalize("NFD", ch)
        if len(ch) == 1 and accents and base.isalpha() and all(map(unicodedata.combining, accents)):
            bases[ch] = base.lower()
            marks.update(accents)
    return "".join([*bases, *sorted(marks)]), "".join(bases.values())


ACCENTED, UNACCENTED = _accent_table()
_PY_TABLE = {ord(a): (UNACCENTED[i] if i < len(UNACCENTED) else None) for i, a in enumerate(ACCENTED)}


def fold(col: Column | str) -> Column:
    """Case- and accent-insensitive comparison key; NULL stays NULL, spaces count."""
    c = F.lower(F.col(col) if isinstance(col, str) else col)
    plain = F.octet_length(c) == F.char_length(c)  # ASCII has nothing to map
    return F.when(plain, c).otherwise(F.translate(c, ACCENTED, UNACCENTED))


def fold_sql(expr: str) -> str:
    """The same key as ``fold`` written as Spark SQL text around ``expr``."""
    return f"translate(lower({expr}), '{ACCENTED}', '{UNACCENTED}')"


def _fold_literal(text: str) -> str:
    return text.lower().translate(_PY_TABLE)


def fold_literal(text: str) -> str:
    """Python-side fold of a parameter value, identical to ``fold`` on a column."""
    return _fold_literal(text)


def clean_country(col: Column | str) -> Column:
    """Country-cell cleaning: outer spaces, then all leading commas, then leading spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.ltrim(F.ltrim(F.trim(c), F.lit(",")))


# The digits after leading spaces and zeros.
LEADING_DIGITS = "^ *0*([0-9]*)"


def leading_number(col: Column | str) -> Column:
    """Number formed by the leading decimal digits after leading spaces; 0 when none.

    Returns a ``decimal(38,0)`` so averages can be rounded exactly half up; leading
    zeros don't count. A number of more than 30 digits, which would leave no room for sums, is
    NULL here and left to ``leading_double``. A NULL input stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, LEADING_DIGITS, 1)
    number = F.when(digits == "", F.lit(0)).when(F.length(digits) <= 30, digits.try_cast("decimal(38,0)"))
    return F.when(c.isNotNull(), number.cast("decimal(38,0)"))


def leading_double(col: Column | str) -> Column:
    """The number that ``leading_number`` finds, of any length, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.lit("0"), F.regexp_extract(c, LEADING_DIGITS, 1)).cast("double"))


# Full English month names accepted in an added date such as "September 5, 2020".
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

_DATE_SHAPE = r"^(?i)(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]{4}$"


def parse_added_date(col: Column | str) -> Column:
    """Parse an added date: outer spaces trimmed, ``<Month> <d>, <yyyy>``, a real date.

    Anything else (short month names, ISO dates, 30 February) gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = F.trim(c)
    return F.when(s.rlike(_DATE_SHAPE), F.try_to_date(s, "MMMM d, yyyy"))
