"""Column expressions for names, match keys, dates and amounts.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. The regular expressions are written so that Java's and RE2's dialects read
them the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII controls, the information
# separators 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
WS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# The same characters one by one.
WS_CHARACTERS = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# Placeholder text a missing name turns into when it is rendered as text.
MISSING_NAME = "NAN"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(col, F.lit(WS_CHARACTERS))


def normalise_name(col: Column) -> Column:
    """Upper-case and strip a name; a missing name becomes the text ``NAN``."""
    return strip_ws(F.upper(F.coalesce(col, F.lit(MISSING_NAME.lower()))))


def match_key(col: Column) -> Column:
    """Comparison key of a name: upper case, only A-Z and white space, stripped.

    Inner white space is kept as it is, so ``SITI  AMINAH`` keeps both spaces.
    """
    return strip_ws(F.regexp_replace(F.upper(col), f"[^A-Z{WS}]", ""))


def key_words(key: Column, min_len: int = 3) -> Column:
    """Distinct words of a match key having at least ``min_len`` letters."""
    words = F.split(key, f"[{WS}]+")
    return F.array_distinct(F.filter(words, lambda w: F.length(w) >= min_len))


# ---------------------------------------------------------------- dates and numbers

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_sheet_date(col: Column) -> Column:
    """Read a sheet cell as a date: ``yyyy-MM-dd`` (any time part dropped) or
    ``MM/dd/yyyy``. Other text and impossible dates give null."""
    s = strip_ws(col)
    iso = F.when(s.rlike(_ISO_DATE), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))
    us = F.when(s.rlike(_US_DATE), F.try_to_date(s, "M/d/yyyy"))
    return F.coalesce(iso, us)


_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_amount(col: Column, scale: str = "decimal(18,2)") -> Column:
    """Read plain signed decimal text as money; anything else (thousands separators,
    currency signs, words) is null."""
    s = strip_ws(col)
    return F.when(s.rlike(_PLAIN_NUMBER), s.try_cast(scale))


def is_fraction(col: Column) -> Column:
    """Plain signed decimal text that isn't a whole number, however small the fraction."""
    return F.coalesce(strip_ws(col).rlike(r"^[+-]?[0-9]*\.[0-9]*[1-9][0-9]*$"), F.lit(False))


def truncated_sum(cells: list[Column], scale: str = "decimal(18,2)") -> Column:
    """The sum of cells with plain decimal text, cut toward zero to a whole number; other cells count as 0.

    Whole numbers and the first 18 decimals are added up apart from each other, so nothing is
    rounded. Spreadsheets keep 17 digits at most.
    """
    unit = 10**18

    def signed(number: Column) -> Column:
        before = F.regexp_extract(number, r"^[+-]?([0-9]*)", 1)
        decimals = F.rpad(F.regexp_extract(number, r"\.([0-9]{0,18})", 1), 18, "0").cast("long")
        sign = F.when(number.startswith("-"), -1).otherwise(1).cast("long")
        whole = F.when(before == "", 0).otherwise(before.try_cast("decimal(17,0)").cast("long"))
        return F.struct((sign * whole).alias("whole"), (sign * decimals).alias("parts"))

    def add(total: Column, number: Column) -> Column:
        readable = number["whole"].isNotNull()
        return F.when(readable, F.struct((total["whole"] + number["whole"]).alias("whole"), (total["parts"] + number["parts"]).alias("parts"))).otherwise(total)

    def cut(total: Column) -> Column:
        whole, parts = total["whole"] + F.call_function("div", total["parts"], F.lit(unit)), total["parts"] % unit
        return F.when((whole > 0) & (parts < 0), whole - 1).when((whole < 0) & (parts > 0), whole + 1).otherwise(whole)

    # Most cells are blank: they are left out before anything is read from them.
    filled = F.transform(F.array_compact(F.array(*cells)), strip_ws)
    numbers = F.transform(F.filter(filled, lambda text: text.rlike(_PLAIN_NUMBER)), signed)
    nothing = F.struct(F.lit(0).cast("long").alias("whole"), F.lit(0).cast("long").alias("parts"))
    return F.aggregate(numbers, nothing, add, cut).try_cast(scale)


def is_blank_method(col: Column) -> Column:
    """A normalised payment method that carries no information."""
    return col.isNull() | col.isin("", "NAN", "NONE", "NULL")
