"""Scalar column functions shared by the cleaners, checks and reports.

Every function returns a native Spark ``Column`` so expressions stay inside whole-stage
code generation. Parsing uses the ``try_`` forms, which give null on bad input whether ANSI
mode is on or off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the CRM export uses for "no value"; matched exactly (case-sensitive, untrimmed).
PLACEHOLDER_VALUES = ["UNKNOWN", "XX_CITY", "N/A", "NULL", ""]

# The billing status a sale must carry, compared exactly, to count as completed.
COMPLETED = "completed"

# The billing status values the system defines.
KNOWN_STATUSES = ["completed", "pending", "failed", "refunded"]

_NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: str | Column) -> Column:
    """Text to double; anything that is not a finite decimal number is null: ``abc``, ``''``,
    ``1,234.50``, and also ``NaN``, ``inf`` and ``12d``, which a plain cast would accept."""
    c = _col(c)
    number = F.when(c.cast("string").rlike(_NUMBER), c.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_iso_date(c: str | Column) -> Column:
    """Text in ``yyyy-MM-dd`` form to a date; other forms and impossible dates are null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


# Spark's default date format is yyyy-MM-dd, so a date parsed without a pattern is an ISO date.
parse_date = parse_iso_date


def parse_int_via_double(c: str | Column) -> Column:
    """Text to int through double, truncating: ``'12.0'`` gives 12, ``'n/a'`` null."""
    d = parse_double(c)
    return F.when(F.abs(d) < F.lit(2147483648.0), d.cast("int"))


def parse_exactly(c: str | Column, type_name: str) -> Column:
    """Text to ``type_name``, null unless the whole text is a value of that type, spaces around
    it included: ``' 5'`` is no number, and ``'12.0'`` is an int but ``'12.5'`` is not."""
    c = _col(c)
    if type_name == "string":
        return c
    number = parse_double(c)
    whole = (number == F.floor(number)) & number.between(-2147483648, 2147483647)
    parsed = {"double": number, "int": F.when(whole, number.cast("int")), "date": parse_iso_date(c)}
    return F.when(~c.rlike(r"^\s|\s$"), parsed.get(type_name, c.try_cast(type_name)))


def parse_price(c: str | Column) -> Column:
    """Rupee price text such as ``"₹3,995.00"`` to double: drops ``₹``, ``,`` and ``"``."""
    return parse_double(F.translate(_col(c), '₹,"', ""))


def nullify_placeholders(c: str | Column, tokens: Iterable[str] = PLACEHOLDER_VALUES) -> Column:
    """Null when the value is exactly one of ``tokens``; otherwise the value unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def clean_text(c: str | Column, tokens: Iterable[str] = PLACEHOLDER_VALUES) -> Column:
    """Trimmed value, null when it is empty or a placeholder after trimming."""
    t = F.trim(_col(c))
    return F.when(~t.isin(list(tokens)), t)


def normalized_email(c: str | Column) -> Column:
    """Trimmed, lower-cased e-mail; placeholders and blanks give null."""
    t = F.lower(F.trim(_col(c)))
    return F.when(~t.isin(["n/a", "null", ""]), t)


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date, as a date."""
    return F.trunc(_col(c), "month")


def discounted_price(price: str | Column, pct: str | Column) -> Column:
    """``price - price * pct / 100``, unrounded; null when either input is null."""
    p = _col(price)
    return p - p * _col(pct) / F.lit(100)


def line_total(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity."""
    return _col(price) * _col(quantity)


def relative_diff(a: str | Column, b: str | Column) -> Column:
    """``|a - b| / |b|`` as double; null when either is null or ``b`` is 0."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.try_divide(F.abs(a - b), F.abs(b))


def percent_of(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up; null when ``whole`` is 0 or null."""
    return F.round(F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100, places)


def exceeds_tolerance(diffs: Iterable[str | Column], tol: float) -> Column:
    """True when any difference is strictly above ``tol``; a null difference counts as 0."""
    flags = [F.coalesce(_col(d), F.lit(0.0)) > F.lit(tol) for d in diffs]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_day_start_micros(d: str | Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of ``d + plus_days``."""
    return (F.unix_date(_col(d)).cast("long") + F.lit(plus_days)) * F.lit(86_400_000_000)
