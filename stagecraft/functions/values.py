"""Column functions that turn raw text into typed staging values.

Casts never throw: anything that does not parse becomes NULL, and callers
decide whether a NULL from a non-NULL input quarantines the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecraft.functions.text import strip

# Missing-value tokens of a CSV reader's defaults, matched exactly, case-sensitive
# and without trimming.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_DAY_FIRST = r"(?s)^(?:([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})|.*)\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PERCENT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """NULL when the text is exactly a missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def normalize_id(c: Column | str) -> Column:
    """Reading id without surrounding white space; NULL stays NULL."""
    return strip(_col(c).cast("string"))


def parse_day_first(c: Column | str) -> Column:
    """Lenient day-first ``d-M-yyyy H:m`` timestamp without time zone.

    Day, month, hour and minute take one or two digits, the year four.
    Seconds, other layouts, padding and impossible dates give NULL.
    """
    # One pass puts the year first; any other text becomes one that is no timestamp.
    return F.regexp_replace(_col(c), _DAY_FIRST, "$3-$2-$1 $4:$5").try_cast("timestamp_ntz")


def parse_temperature(c: Column | str) -> Column:
    """Decimal text (padding allowed) as a double; tokens, NaN and junk give NULL."""
    s = strip(null_tokens(c))
    return F.when(s.rlike(_DECIMAL), s.cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_year(c: Column | str) -> Column:
    """Whole-number year, one trailing ``.0`` allowed, as int; NULL if it does not cast."""
    s = F.regexp_replace(_col(c), r"\.0\z", "")
    return F.when(s.rlike(_INTEGER), s.try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """Optional '-' and digits as a long; NULL if it does not cast."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def parse_percent(c: Column | str) -> Column:
    """Decimal with at most two decimals as decimal(5,2); NULL if it does not fit."""
    c = _col(c)
    return F.when(c.rlike(_PERCENT), c.try_cast("decimal(5,2)"))


def base_units(amount: Column | str, unit: Column | str) -> Column:
    """Amount in base currency units: RIBUAN is thousands, JUTAAN millions, else NULL."""
    amount, unit = _col(amount), _col(unit)
    scale = F.when(unit == "RIBUAN", F.lit(1000)).when(unit == "JUTAAN", F.lit(1000000))
    return amount.cast("decimal(38,0)") * scale.cast("decimal(38,0)")
