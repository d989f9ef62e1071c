"""Column expressions used across the cleaning and analysis jobs (all JVM-side built-ins)."""

from immunolytics.functions.numeric import clip, nan_to_null, round_half_up, safe_divide
from immunolytics.functions.text import (
    WHITESPACE,
    normalize_text,
    parse_year,
    starts_with_footer,
    strip_whitespace,
    title_domain,
)

__all__ = [
    "WHITESPACE",
    "clip",
    "nan_to_null",
    "normalize_text",
    "parse_year",
    "round_half_up",
    "safe_divide",
    "starts_with_footer",
    "strip_whitespace",
    "title_domain",
]
