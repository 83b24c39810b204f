"""Text clean-up expressions: white-space trimming, markup stripping and length caps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space (Unicode white space).
WS_CLASS = (r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
            r"\x{202F}\x{205F}\x{3000}]")

# Injection fragments deleted by the portal, case-sensitively, in this order.
DEFAULT_FRAGMENTS = ("'--", "; DROP", "UNION SELECT", "1=1")

# Markup: comments, and start or end tags that begin with a letter.
_TAG = r"(?s)<!--.*?-->|</?[A-Za-z][^<>]*>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, as Python's ``str.strip``."""
    return F.regexp_replace(_col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def is_blank(c: Column | str) -> Column:
    return strip_ws(_col(c)) == F.lit("")


def strip_markup(c: Column | str) -> Column:
    """Drop HTML tags and comments, keep the text between them, and escape stray &, < and >."""
    text = F.regexp_replace(_col(c), _TAG, "")
    text = F.replace(text, F.lit("&"), F.lit("&amp;"))
    text = F.replace(text, F.lit("<"), F.lit("&lt;"))
    return F.replace(text, F.lit(">"), F.lit("&gt;"))


def sanitize_text(c: Column | str, max_length: int = 200, fragments=DEFAULT_FRAGMENTS) -> Column:
    """Clean user text: strip markup, keep the first ``max_length`` characters,
    delete each fragment once in order, and trim. Null or empty gives ''."""
    text = F.coalesce(_col(c), F.lit(""))
    text = strip_markup(text)
    text = F.substring(text, 1, int(max_length))
    for frag in fragments:
        text = F.replace(text, F.lit(frag), F.lit(""))
    return strip_ws(text)
