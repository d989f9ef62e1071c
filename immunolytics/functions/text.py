"""Text expressions: white-space stripping, NULL tokens, year parsing, domain checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace), in code point
# order: tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C-U+001F, space, next line U+0085, no-break
# space U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line and
# paragraph separators U+2028 and U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text values that mean "missing" once stripped.
NULL_TOKENS = ("nan", "None")

# A decimal number. Spark's cast alone would also take a type suffix, as in '2015d'.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

FOOTER_PREFIX = "Created:"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim); NULL stays NULL."""
    return F.trim(c, F.lit(WHITESPACE))


def _last(c: Column) -> Column:
    return F.substring(c, -1, 1)


def normalize_text(c: Column, null_tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Strip the value, then turn the exact tokens 'nan' and 'None' into NULL; '' stays ''.

    Nearly all values start and end with a printing ASCII character, so they have
    nothing to strip. Comparing bytes tells so far more cheaply than a trim or a pattern.

    The other values are stripped in a lambda. Spark then compiles a wide projection
    as many small methods. As a single one it would be too long for the JVM's
    compiler, which leaves methods of over 8,000 bytes to its slow interpreter.
    """
    tidy = c.between("!", "~~") & _last(c).between("!", "~") & ~c.isin(*null_tokens)
    stripped = F.transform(F.array(c), strip_whitespace)
    return F.when(tidy, c).otherwise(F.get(F.filter(stripped, lambda s: ~s.isin(*null_tokens)), F.lit(0)))


def parse_year(c: Column) -> Column:
    """Whole-number text ('2015', '2015.0') to int; anything else, fractions included, to NULL."""
    digits = c.between("0", "9~") & _last(c).between("0", "9")
    d = F.when(c.rlike(NUMBER), c.try_cast("double"))
    whole = (d == F.floor(d)) & d.between(-2147483648, 2147483647)
    return F.coalesce(F.when(digits, c.try_cast("int")), F.when(whole, d.cast("int")))


def starts_with_footer(c: Column, prefix: str = FOOTER_PREFIX) -> Column:
    """True for the footer row's key; a NULL key is not a footer (never NULL itself)."""
    return F.coalesce(c.startswith(prefix), F.lit(False))


def title_domain(c: Column, values: tuple[str, ...] = ("Yes", "No")) -> Column:
    """Title-case the text; anything outside the allowed values becomes NULL."""
    t = F.initcap(c)
    return F.when(t.isin(*values), t)
