"""Column expressions shared by the cleaning jobs and the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values at or above this magnitude are a missing-number sentinel in the
# source files (the largest double, 1.79769313486232e+308, written as text).
SENTINEL_MAGNITUDE = 1e300

# Spanish month names, January to December, as they appear (accent-folded,
# lower case) in the names of monthly delivery files.
SPANISH_MONTHS = (
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
)

# Accented letters and their plain forms, for accent folding of file paths.
ACCENTED = "áéíóúüñàèìòùâêîôûÁÉÍÓÚÜÑÀÈÌÒÙÂÊÎÔÛ"
PLAIN = "aeiouunaeiouaeiouAEIOUUNAEIOUAEIOU"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim and drop double quotes."""
    return F.replace(F.trim(col_(c)), F.lit('"'), F.lit(""))


def keep_if(value: Column, test) -> Column:
    """``value`` where ``test(value)`` holds, else null, with ``value`` evaluated once.

    Writing ``when(test(v), v)`` repeats the whole expression of ``v``; when a
    filter on the result is pushed below the projection that defines it, the
    copies are no longer shared and an expensive parse runs several times.
    """
    return F.try_element_at(F.filter(F.array(value), test), F.lit(1))


def is_code(t: Column) -> Column:
    """Whether a clean text is a code: neither empty nor the numeric sentinel."""
    return (t != "") & ~t.startswith("1.797")


def clean_code(c: str | Column) -> Column:
    """A delivered code: trimmed, unquoted; empty or the numeric sentinel gives null."""
    return keep_if(clean_text(c), is_code)


def strip_zeros(c: str | Column) -> Column:
    """Trim and remove leading zeros, '0' when nothing is left; null stays null.

    Codes lost their leading zeros in some years ('035' became '35'), so codes
    are compared in this form.
    """
    t = F.regexp_replace(F.trim(col_(c)), "^0+", "")
    return F.when(col_(c).isNull(), F.lit(None).cast("string")).when(t == "", F.lit("0")).otherwise(t)


def zero_fill(c: str | Column, width: int) -> Column:
    """Left-pad with '0' to ``width``; longer values are kept whole (``lpad`` would cut them)."""
    x = col_(c)
    return F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)


def decimal_number(t: Column) -> Column:
    """Text of a decimal number to double, else null.

    A cast also takes type suffixes and hexadecimal powers ('12d', '12f', '0x1p3'); no decimal number holds their letters.
    """
    return F.when(~t.rlike("[dDfFpP]"), t.try_cast("double"))


def decimal_point(t: Column) -> Column:
    """A number with a decimal comma and dots between thousands, written with a decimal point."""
    return F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))


def is_value(v: Column) -> Column:
    """Whether a double is a delivered value: neither NaN nor the sentinel."""
    return ~F.isnan(v) & (F.abs(v) < SENTINEL_MAGNITUDE)


def parse_number(c: str | Column, decimal_comma: Column | bool) -> Column:
    """Text to double in the file's dialect.

    With a decimal comma every '.' is a thousands mark and is removed, then ','
    becomes the decimal point. Unparsable text, NaN and the sentinel give null.
    """
    t = clean_text(c)
    comma = decimal_point(t)
    if isinstance(decimal_comma, Column):
        t = F.when(decimal_comma, comma).otherwise(t)
    elif decimal_comma:
        t = comma
    return keep_if(decimal_number(t), is_value)


def month_from_yymm(c: str | Column) -> Column:
    """A YYMM reference month ('1201' is 2012-01) to the first day of that month.

    The text is trimmed, unquoted and zero-filled to 4; it must then be four
    digits: the first two are the year in 2000-2099, the last two the month.
    Anything else gives null.
    """
    t = zero_fill(clean_text(c), 4)
    ok = t.rlike("^[0-9]{4}$")
    year = F.lit(2000) + F.substring(t, 1, 2).try_cast("int")
    month = F.substring(t, 3, 2).try_cast("int")
    return F.when(ok & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def fold_accents(c: str | Column) -> Column:
    return F.translate(col_(c), ACCENTED, PLAIN)


def member_month(c: str | Column) -> Column:
    """Month number named by a delivery file path (accent-folded, any case).

    The first month, in calendar order, whose Spanish name occurs in the path
    wins; null when none does.
    """
    folded = F.lower(fold_accents(col_(c)))
    return F.coalesce(*[F.when(folded.contains(name), F.lit(i + 1)) for i, name in enumerate(SPANISH_MONTHS)])


def delivery_year(archive: str | Column) -> Column:
    """The four digits after 'impo_' in a yearly package name."""
    return F.regexp_extract(col_(archive), r"(?i)impo_([0-9]{4})", 1).try_cast("int")


def is_redelivery(archive: str | Column) -> Column:
    return col_(archive).endswith("_b.zip")


def base_archive(archive: str | Column) -> Column:
    """Name of the original package of a '_b' re-delivery."""
    return F.regexp_replace(col_(archive), "_b\\.zip$", ".zip")


def year_month_text(c: str | Column) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def month_start_from_text(c: str | Column) -> Column:
    """'YYYY-MM' text to the first day of the month; null when not of that form."""
    t = F.trim(col_(c))
    return F.when(t.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is 0 or either is null."""
    return F.try_divide(col_(a), F.when(col_(b) != 0, col_(b)))
