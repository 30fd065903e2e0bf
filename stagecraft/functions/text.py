"""Column functions for the text cleaning done on tweets and document cells.

Every function takes and returns a Column and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip() sees it: U+0009..U+000D,
# U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
EDGE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (Spark's one-argument ``trim`` removes
    only spaces); ``btrim`` with the character set avoids a regular expression."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE))


def normalize_terminator(c: Column | str) -> Column:
    """Treat a final CR LF as one LF, as a text-mode file reader does."""
    c = _col(c)
    return F.when(c.endswith("\r\n"), F.concat(F.left(c, F.length(c) - 2), F.lit("\n"))).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True when nothing remains after removing surrounding white space."""
    return strip(c) == F.lit("")


def split_fields(c: Column | str) -> Column:
    """Split at every pipe, no quoting, empty fields kept."""
    return F.split(_col(c), r"\|", -1)


def field(parts: Column, i: int) -> Column:
    """0-based field of a split array; NULL when absent (safe under ANSI mode)."""
    return F.get(parts, i)


def bracket_date(c: Column | str) -> Column:
    """Date text of a bracketed timestamp field.

    Strip, drop the first and last character unchecked and keep the text
    before the first space, so ``[2026-03-02 10:00:00]`` gives ``2026-03-02``
    and an unbracketed ``2026-03-02 10:00:00`` gives ``026-03-02``.
    """
    s = strip(c)
    inner = F.substring(s, F.lit(2), F.length(s) - F.lit(2))
    return F.substring_index(inner, " ", 1)


def bracket_timestamp(c: Column | str) -> Column:
    """Timestamp without time zone of a field ``[yyyy-MM-dd HH:mm:ss]``; NULL otherwise."""
    s = strip(c)
    pat = r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\]\z"

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    # Once the pattern matches, every part sits at a fixed position.
    return F.when(
        s.rlike(pat),
        F.try_make_timestamp_ntz(part(2, 4), part(7, 2), part(10, 2), part(13, 2), part(16, 2),
                                 part(19, 2)),
    )


# Java's \W stands for all but ASCII letters, digits and underscore. It is matched
# many times faster than a negated class of ranges.
def sanitize_username(c: Column | str) -> Column:
    """Each code point outside ASCII letters, digits and underscore becomes one space."""
    return F.regexp_replace(_col(c), r"\W", " ")


def sanitize_text(c: Column | str) -> Column:
    """Each code point outside ASCII letters and digits becomes one space."""
    return F.regexp_replace(_col(c), r"[\W_]", " ")


def handle(c: Column | str) -> Column:
    """Account name of a raw author field: stripped, one leading '@' removed, lower-cased."""
    return F.lower(F.regexp_replace(strip(c), r"^@", ""))


def tag_runs(c: Column | str, marker: str) -> Column:
    """Lower-cased ASCII word runs following ``marker`` (``#`` or ``@``), in order."""
    return F.transform(
        F.regexp_extract_all(_col(c), F.lit(marker + r"([A-Za-z0-9_]+)"), 1),
        lambda t: F.lower(t),
    )


def words(c: Column | str) -> Column:
    """Maximal runs of ASCII letters and digits, lower-cased, in order."""
    return F.transform(
        F.regexp_extract_all(_col(c), F.lit(r"([A-Za-z0-9]+)"), 1),
        lambda t: F.lower(t),
    )


def clean_text(c: Column | str) -> Column:
    """Each run of CR, LF or tab becomes one space, then strip; NULL stays NULL."""
    return strip(F.regexp_replace(_col(c), r"[\r\n\t]+", " "))


def remove_spaces(c: Column | str) -> Column:
    """Delete every space character."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def strip_thousands(c: Column | str) -> Column:
    """Delete literal dots, the thousands separators of amounts."""
    return F.replace(_col(c), F.lit("."), F.lit(""))


def output_name(c: Column | str) -> Column:
    """Structured-zone file name: every ``.pdf`` or ``.txt`` becomes ``.csv``."""
    return F.replace(F.replace(_col(c), F.lit(".pdf"), F.lit(".csv")), F.lit(".txt"), F.lit(".csv"))


def name_date(c: Column | str, prefix_pattern: str) -> Column:
    """The yyyy-MM-dd date right after ``prefix_pattern`` in a file name, as a date."""
    text = F.regexp_extract(_col(c), "^" + prefix_pattern + r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
