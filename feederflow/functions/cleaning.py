"""Column expressions that clean raw feed text. All are native Catalyst expressions.

They never raise on dirty input: anything that does not have the expected shape is NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feederflow.model import TECHNOLOGY_COLUMNS

_WS = r"[ \t\n\r\f\x0B]*"
# Optional outer white space, optional minus, digits, optional fraction, optional exponent.
NUMBER_PATTERN = rf"^{_WS}(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?){_WS}\z"

# The three date shapes the feeds use, each with the pattern its text is read with.
DATE_SHAPES = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_number(c: str | Column) -> Column:
    """Text to double when it is a plain decimal or exponent number, else NULL."""
    # One regex pass: the extracted core is empty exactly when the text is not a number.
    core = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    return F.when(core != "", core.try_cast("double")).otherwise(F.lit(None).cast("double"))


def normalize_date(c: str | Column) -> Column:
    """Date text before the first space, in one of the three feed shapes; else NULL.

    A well-shaped but impossible date (February 30th, month 13) is NULL, never an error.
    """
    head = F.substring_index(_col(c), " ", 1)
    expr = F.lit(None).cast("date")
    for pattern, fmt in reversed(DATE_SHAPES):
        expr = F.when(head.rlike(pattern), F.try_to_date(head, fmt)).otherwise(expr)
    return expr


def clean_header_name(c: str | Column) -> Column:
    """Header name with outer white space trimmed, then every byte-order mark removed."""
    trimmed = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, "\ufeff", "")


def _encoded(c: Column) -> Column:
    # Backslash and pipe are escaped, so the separator and the NULL marker cannot occur
    # inside an encoded value.
    text = F.regexp_replace(F.regexp_replace(c.cast("string"), r"\\", r"\\\\"), r"\|", r"\\|")
    return F.coalesce(text, F.lit("\\N"))


def row_fingerprint(cols: Iterable[str | Column], floating: Iterable[str] = ()) -> Column:
    """SHA-256 hex of the values, unambiguously encoded: equal exactly when all values are equal.

    Columns named in ``floating`` are doubles; -0.0 is encoded as 0.0, the value it equals.
    """
    floating = set(floating)
    values = [(_col(c) + F.lit(0.0)) if isinstance(c, str) and c in floating else _col(c) for c in cols]
    return F.sha2(F.concat_ws("|", *[_encoded(v) for v in values]), 256)


def fingerprint_of(df, cols: Iterable[str]) -> Column:
    """``row_fingerprint`` over columns of ``df``, its double columns recognised by type."""
    cols = list(cols)
    doubles = [f.name for f in df.schema.fields if f.name in cols and f.dataType.typeName() in ("double", "float")]
    return row_fingerprint(cols, doubles)


def business_key(utility: str | Column, natural_id: str | Column) -> Column:
    """Utility, a pipe, then the natural id; a NULL id gives the bare utility."""
    return F.concat_ws("|", _col(utility), _col(natural_id))


def technology_mix(columns: Iterable[tuple[str, str]] = TECHNOLOGY_COLUMNS) -> Column:
    """Map of canonical technology to MW over the per-technology columns, positive values only."""
    rated = F.array(*(F.struct(F.lit(name).alias("technology"), normalize_number(column).alias("mw"))
                      for column, name in columns))
    return F.map_from_entries(F.filter(rated, lambda r: r["mw"] > 0))


def null_as_zero_sum(*cols: str | Column) -> Column:
    """Sum of numeric text columns, an unreadable or missing value counting as 0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(normalize_number(c), F.lit(0.0))
    return total


def _rounded_total(exact: Column, values: Column, places: int) -> Column:
    total = F.when(F.count(exact) == F.count(values), F.round(F.try_sum(exact), places).cast("double"))
    return F.coalesce(total, F.round(F.sum(values.cast("double")), places))


def rounded_sum(c: str | Column, places: int) -> Column:
    """Aggregate: exact decimal sum rounded half-up, as double; NULL when every value is NULL.

    Summing as decimal makes the result independent of row order. If a value or the total is too
    large for that, the sum is that of the doubles.
    """
    return _rounded_total(_col(c).try_cast("decimal(38,12)"), _col(c), places)


def partial_sum(c: str | Column) -> Column:
    """Aggregate: the unrounded sum of some of the values, ``exact`` where decimals hold it and as
    ``double``, for ``rounded_sum_of_parts``."""
    exact = _col(c).try_cast("decimal(38,12)")
    return F.struct(F.when(F.count(exact) == F.count(_col(c)), F.try_sum(exact)).alias("exact"),
                    F.sum(_col(c).cast("double")).alias("double"))


def rounded_sum_of_parts(c: str | Column, places: int) -> Column:
    """Aggregate: what ``rounded_sum`` gives for all values whose partial sums these are."""
    return _rounded_total(_col(c)["exact"], _col(c)["double"], places)


def rounded_ratio_pct(part: str | Column, whole: str | Column, places: int) -> Column:
    """100 * part / whole rounded half-up, as double."""
    num = _col(part).cast("decimal(38,0)") * F.lit(100)
    return F.round(num / _col(whole).cast("decimal(38,0)"), places).cast("double")
