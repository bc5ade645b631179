"""Column expressions that clean hand-entered sheet cells.

Every function here maps Columns to a Column and stays inside Spark's
JVM expression engine, so it runs in whole-stage codegen with no Python
on the hot path.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a spreadsheet reader treats as an empty cell (exact match).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Unicode whitespace plus the ASCII separators U+001C..U+001F, which Python's
# str.strip() also removes and Java's Unicode \s does not.
_WS = r"[\s\x1c-\x1f]"
_WS_RUN_RE = rf"(?U){_WS}+"

# A plain decimal number: optional sign, ASCII digits, optional point and
# fraction, optional exponent.
PLAIN_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_INTEGER_RE = r"^[+-]?[0-9]+$"
INTEGER_TEXT_RE = r"^-?[0-9]+$"

# The grammar of a float literal as spreadsheet users type it: digits may be
# grouped with single underscores, and the special values inf/infinity/nan.
_DIGITS = r"[0-9](?:_?[0-9])*"
_FLOAT_RE = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
_SPECIAL_FLOAT_RE = r"(?i)^[+-]?(inf|infinity|nan)$"


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) outside ASCII, with its ASCII value.

    Built from the Unicode database by rule rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_NON_ASCII_DIGITS, _ASCII_DIGITS = _decimal_digit_map()


# Every character Python's str.isspace() accepts, built from the Unicode
# database by rule; trimming this set is exactly Python's str.strip().
_WHITESPACE_CHARS = "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's str.strip does.

    Most texts begin and end with a visible ASCII character, which is cheaper to see than to look for every kind of whitespace.
    """
    bare = (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(_WHITESPACE_CHARS)))


def is_missing(c: Column) -> Column:
    """True for NULL and for the exact texts a spreadsheet reader turns into empty cells.

    A whitespace-only cell is *not* missing.
    """
    return c.isNull() | c.isin(MISSING_TOKENS)


def present(c: Column) -> Column:
    """The cell, or NULL when it is missing."""
    return F.when(~is_missing(c), c)


def cell_at(cells: Column, pos: Column) -> Column:
    """Cell at 0-based position ``pos`` of an array; NULL beyond the end or for a NULL position."""
    return F.when(pos.isNotNull(), F.try_element_at(cells, pos + 1))


def normalize_header(c: Column) -> Column:
    """Header text used for role matching.

    Removes every byte-order mark, strips, uppercases and collapses each run
    of whitespace (spaces, tabs, line breaks) to one space.
    """
    no_bom = F.regexp_replace(c, "\ufeff", "")
    return F.regexp_replace(F.upper(strip(no_bom)), _WS_RUN_RE, " ")


def plain_number(text: Column) -> Column:
    """DOUBLE value of already-stripped text that is a plain decimal number, else NULL.

    The regex guard keeps Spark from accepting forms such as ``1D``, ``2f``
    or ``0x1p3``.
    """
    return F.when(text.rlike(PLAIN_NUMBER_RE), text.try_cast("double"))


# From here on every DOUBLE is whole, and floor() would soon leave the range of 64 bits.
_ALL_WHOLE = float(1 << 53)


def is_whole(v: Column) -> Column:
    """True when a DOUBLE is finite and has no fractional part."""
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))) & ((F.abs(v) >= _ALL_WHOLE) | (v == F.floor(v)))


def whole_number_long(text: Column) -> Column:
    """BIGINT of stripped text that is a plain decimal number with a whole value, else NULL."""
    v = plain_number(text)
    exact = F.when(text.rlike(_PLAIN_INTEGER_RE), text.try_cast("long"))
    return F.coalesce(exact, F.when(is_whole(v), v.try_cast("long")))


def whole_number_text(text: Column) -> Column:
    """Integer text of stripped text that is a plain decimal number with a whole value, else NULL.

    ``01`` and ``1.0`` become ``1``.
    """
    v = plain_number(text)
    exact = F.when(text.rlike(_PLAIN_INTEGER_RE), text.try_cast("decimal(38,0)"))
    dec = F.coalesce(exact, F.when(is_whole(v), v.try_cast("decimal(38,0)")))
    return dec.cast("string")


def truncated_number_text(text: Column) -> Column:
    """Plain decimal number truncated toward zero, as integer text ('2023.9' -> '2023')."""
    v = plain_number(text)
    exact = F.when(text.rlike(_PLAIN_INTEGER_RE), text.try_cast("decimal(38,0)"))
    trunc = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))),
                   F.when(F.abs(v) >= _ALL_WHOLE, v.try_cast("decimal(38,0)")).when(v < 0, F.ceil(v)).otherwise(F.floor(v)))
    return F.coalesce(exact, trunc).cast("string")


def code_text(c: Column) -> Column:
    """The stripped and uppercased cell, or NULL when it is missing."""
    return F.upper(strip(present(c)))


def usable_code(u: Column) -> Column:
    """A ``code_text``, or NULL when it is blank or 'NAN'."""
    return F.when(~u.isin("", "NAN"), u)


def holds_code(c: Column) -> Column:
    """True when :func:`clean_code` of the cell isn't NULL, found without cleaning it.

    Texts that begin with an ASCII letter other than N hold a code, which is true of most and cheap to see.
    """
    plain = ((c >= "A") & (c < "N")) | ((c >= "O") & (c < "n")) | ((c >= "o") & (c < "{"))
    return F.when(plain, F.lit(True)).otherwise(~is_missing(c) & ~c.rlike(rf"(?U)^{_WS}*([nN][aA][nN])?{_WS}*\z"))


def clean_code(c: Column) -> Column:
    """Plot and layer codes: stripped and uppercased; missing, blank and 'NAN' become NULL."""
    return usable_code(code_text(c))


def clean_code_with_default(c: Column, fill: str = "0") -> Column:
    """As :func:`clean_code`, but a missing code becomes ``fill`` exactly as given."""
    return F.coalesce(clean_code(c), F.lit(fill))


def clean_species(c: Column) -> Column:
    """Species labels: stripped with case kept; missing, '', 'nan' and 'NAN' become NULL."""
    s = strip(present(c))
    return F.when(~s.isin("", "nan", "NAN"), s)


def cover_block(c: Column) -> Column:
    """Cover block: BIGINT when the stripped cell is a whole plain number, else NULL."""
    return whole_number_long(strip(present(c)))


def is_fractional_block(c: Column) -> Column:
    """True when the stripped cell is a plain decimal number whose value is not whole."""
    v = plain_number(strip(present(c)))
    return F.coalesce(v.isNotNull() & ~is_whole(v), F.lit(False))


def density_block(c: Column) -> Column:
    """Density block as canonical text.

    Missing, blank and any-case 'nan' give NULL; whole plain numbers give
    integer text ('01', '1.0' -> '1'); anything else is uppercased text.
    """
    s = strip(present(c))
    usable = s.isNotNull() & (s != "") & (F.lower(s) != "nan")
    return F.when(usable, F.coalesce(whole_number_text(s), F.upper(s)))


def count_value(c: Column) -> Column:
    """Value one count cell adds to a row total.

    Every '*' and ',' is removed, the rest is stripped and read as a float
    the way a spreadsheet user types one: digits may be any Unicode decimal
    digits or grouped with '_', and 'inf' is allowed. Unparseable, missing
    or NaN cells give 0. ``2*3`` reads as 23 and ``1,200`` as 1200.
    """
    s = strip(F.translate(present(c), "*,", ""))
    s = F.translate(s, _NON_ASCII_DIGITS, _ASCII_DIGITS)
    numeric = F.when(s.rlike(_FLOAT_RE), F.regexp_replace(s, "_", "").try_cast("double"))
    special = F.when(s.rlike(_SPECIAL_FLOAT_RE), s.try_cast("double"))
    v = F.coalesce(F.nanvl(F.coalesce(numeric, special), F.lit(0.0)), F.lit(0.0))
    # Most cells are empty or plain digits and need none of this.
    return F.when(is_missing(c), F.lit(0.0)).when(c.rlike("^[0-9]{1,15}$"), c.try_cast("double")).otherwise(v)


def ascii_digits_only(c: Column) -> Column:
    """True when the text is non-empty and made only of ASCII digits."""
    return c.rlike(r"^[0-9]+$")


def casefold(c: Column) -> Column:
    """Full Unicode case folding, close to Python's str.casefold ('ß' -> 'ss').

    The empty text between the two steps keeps Spark from reducing them to ``lower``.
    """
    return F.lower(F.concat(F.upper(c), F.lit("")))
