"""Column -> Column helpers shared by the load and the analyses.

Every helper is a built-in Spark expression, so it stays inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.functions.keywords import default_terms

# Characters Python's str.strip() removes: ASCII white space, the file/group/
# record/unit separators, NEL, NBSP and the Unicode space separators.
_WS = "\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A\u2028\u2029\u202F\u205F\u3000"
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Python float() grammar for finite decimals: optional sign, digits that may be
# grouped with single underscores, optional fraction and exponent.
_DIGITS = r"[0-9](_?[0-9])*"
_PY_FLOAT = rf"^[+-]?(({_DIGITS})(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?$"
_NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = "yyyy-M-d"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.btrim(col_(c), F.lit(_WS))


def plain_number(c: Column | str) -> Column:
    """Decimal text such as ``3.0`` or ``0.5`` as a double; other text (``x``) or null gives null."""
    s = col_(c)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))


def numeric_text(c: Column | str) -> Column:
    """A quoted or bare number from a JSON price series as a double, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(_NUMERIC_TEXT), s.try_cast("double"))


def row_mean(cols: Sequence[Column | str]) -> Column:
    """Mean of the non-null values, summed left to right; null when all are null."""
    values = [col_(c) for c in cols]
    total = F.coalesce(values[0], F.lit(0.0))
    for v in values[1:]:
        total = total + F.coalesce(v, F.lit(0.0))
    present = sum((v.isNotNull().cast("int") for v in values[1:]), values[0].isNotNull().cast("int"))
    return F.when(present > 0, total / present)


def round_price(c: Column | str) -> Column:
    """Round a double to two places on its exact binary value, as Python's ``round(x, 2)``.

    ``format_number`` formats the exact value with half-even rounding, so 2.675
    (stored just below 2.675) gives 2.67 and the exact tie 1.125 gives 1.12.
    """
    x = col_(c)
    text = F.call_function("format_number", x, F.lit("0.00"))
    return F.when(x.isNotNull() & ~F.isnan(x), text.try_cast("double")).otherwise(x)


def flag_or_false(c: Column | str) -> Column:
    """Null flags become false."""
    return F.coalesce(col_(c), F.lit(False))


def date_text(c: Column | str) -> Column:
    """The usable text of a raw print date.

    A JSON object gives the first non-blank string among its ``date``,
    ``value``, ``text`` and ``original`` fields; a JSON list its first
    non-blank string; other text is stripped.  Blank results give null.
    """
    raw = col_(c)
    stripped = strip_ws(raw)
    v = F.try_parse_json(raw)

    def string_at(path: str) -> Column:
        item = F.try_variant_get(v, path, "variant")
        text = strip_ws(F.try_variant_get(item, "$", "string"))
        is_string = F.schema_of_variant(item) == F.lit("STRING")
        return F.when(is_string & (text != ""), text)

    from_object = F.coalesce(*[string_at(f"$.{key}") for key in ("date", "value", "text", "original")])
    items = F.try_variant_get(v, "$", "array<variant>")
    strings = F.filter(
        F.transform(items, lambda x: F.when(
            F.schema_of_variant(x) == F.lit("STRING"), strip_ws(F.try_variant_get(x, "$", "string")))),
        lambda s: s.isNotNull() & (s != ""),
    )
    from_list = F.get(strings, 0)
    starts = F.substring(stripped, 1, 1)
    return (
        F.when(starts.eqNullSafe("{") & v.isNotNull(), from_object)
        .when(starts.eqNullSafe("[") & v.isNotNull(), from_list)
        .otherwise(F.nullif(stripped, F.lit("")))
    )


def lenient_date(c: Column | str) -> Column:
    """Parse year-month-day text with one- or two-digit month and day; null on failure."""
    text = col_(c)
    return F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(text, DATE_PATTERN))


def join_types(c: Column | str) -> Column:
    """Join a list with ", "; a null list stays null and an empty list gives ""."""
    return F.array_join(col_(c), ", ")


def join_clipped(c: Column | str, max_len: int) -> Column:
    """Join a list with "," and keep the first ``max_len`` characters, even mid-item."""
    return F.substring(F.array_join(col_(c), ","), 1, max_len)


def clip_or_empty(c: Column | str, max_len: int = 20) -> Column:
    """Null becomes ""; otherwise the first ``max_len`` characters."""
    return F.substring(F.coalesce(col_(c), F.lit("")), 1, max_len)


def int_or_zero(c: Column | str) -> Column:
    """A double rounded half to even to an int; null or NaN gives 0."""
    x = F.coalesce(col_(c), F.lit(0.0))
    return F.bround(F.nanvl(x, F.lit(0.0))).cast("int")


def money(c: Column | str) -> Column:
    """A two-place decimal(8,2), half up; null when the value is invalid or does not fit."""
    return col_(c).try_cast("decimal(8,2)")


def whole_stat(c: Column | str) -> Column:
    """Parse a creature's power or toughness text into a whole number.

    Stripped text that is blank, contains ``*`` or starts with ``-`` gives
    null; one leading ``+`` is dropped; then the text is read as a Python
    float literal (``1e1`` and ``1_0`` give 10) and kept only when it is a
    finite whole number that fits an int.
    """
    s = strip_ws(c)
    unsigned = F.when(s.startswith("+"), strip_ws(F.substring(s, 2, 1 << 30))).otherwise(s)
    value = F.when(unsigned.rlike(_PY_FLOAT), F.regexp_replace(unsigned, "_", "").try_cast("double"))
    usable = (
        s.isNotNull() & (s != "") & ~s.contains("*") & ~s.startswith("-")
        & value.isNotNull() & (value == F.floor(value)) & (F.abs(value) < 2147483648.0)
    )
    return F.when(usable, value.cast("int"))


def keyword_points(text: Column | str, terms: Iterable[str] | None = None) -> Column:
    """Number of different terms occurring as substrings of the lower-cased text; null gives 0.

    The count is a flat sum of ``instr`` tests, which code generation
    compiles into one tight loop, instead of an interpreted lambda.
    """
    lowered = F.lower(col_(text))
    terms = tuple(dict.fromkeys(t.lower() for t in (terms if terms is not None else default_terms())))
    hits = [F.when(F.instr(lowered, t) > 0, 1).otherwise(0) for t in terms]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return F.coalesce(total, F.lit(0)).cast("int")


def power_points(power: Column | str, toughness: Column | str, points: Column | str) -> Column:
    return col_(power) + col_(toughness) + col_(points)


def print_year(c: Column | str) -> Column:
    return F.year(col_(c))


def text_length(c: Column | str) -> Column:
    """Characters (code points) of the text; null stays null."""
    return F.length(col_(c))


def colors_label(c: Column | str) -> Column:
    """Null or empty color text becomes ``Colorless``."""
    return F.coalesce(F.nullif(col_(c), F.lit("")), F.lit("Colorless"))


def cmc_bucket(c: Column | str) -> Column:
    x = col_(c)
    return (F.when(x <= 2, "0-2").when(x <= 4, "3-4").when(x <= 6, "5-6").otherwise("7+"))


def card_class(types: Column | str) -> Column:
    """``Creature`` when the type text contains "creature" in any case, else ``Non-Creature``."""
    t = F.coalesce(col_(types), F.lit(""))
    return F.when(F.lower(t).contains("creature"), "Creature").otherwise("Non-Creature")


def is_creature_word(types: Column | str) -> Column:
    """The type text contains the whole word "creature" in any case; null does not match."""
    return F.coalesce(col_(types).rlike(r"(?i)\bcreature\b"), F.lit(False))


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.trunc(col_(d), "week")


def color_count(color_id: Column | str) -> Column:
    """0 for null or blank text, else the comma-separated items after removing spaces."""
    c = col_(color_id)
    blank = c.isNull() | (F.trim(c) == "")
    return F.when(blank, F.lit(0)).otherwise(F.size(F.split(F.replace(c, F.lit(" "), F.lit("")), ",", -1)))


def color_amount(n: Column | str) -> Column:
    x = col_(n)
    return (F.when(x == 0, "Colorless").when(x == 1, "Mono-colored")
            .otherwise(F.concat(x.cast("string"), F.lit(" colors"))))


def print_era(d: Column | str) -> Column:
    x = col_(d)
    return (F.when(x < F.lit(_dt.date(2000, 1, 1)), "pre-2000")
            .when(x < F.lit(_dt.date(2010, 1, 1)), "2000s")
            .when(x < F.lit(_dt.date(2020, 1, 1)), "2010s")
            .otherwise("2020+"))


def iso_timestamp(d: Column | str) -> Column:
    """Format a date as ``yyyy-MM-ddT00:00:00Z``."""
    return F.date_format(col_(d), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / 3_600_000_000) * 3_600_000_000)


def store_key(store: Column | str) -> Column:
    """Store names compared without case or surrounding white space."""
    return F.lower(strip_ws(store))
