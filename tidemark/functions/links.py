"""Leaderboard link expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web root of the code-hosting site whose events the tables hold (plain http).
DEFAULT_SITE_ROOT = "http://codehub.test/"
# Fixed text of the leaderboard's link: Chinese for "click me".
DEFAULT_LINK_LABEL = "點我"
# HTML escapes applied to a URL placed in an attribute; '&' must come first.
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]


def html_escape(c: Column) -> Column:
    """Escape ``& < > "`` for HTML; every other character is unchanged."""
    for raw, escaped in HTML_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def repo_url(name: Column | str, base: str = DEFAULT_SITE_ROOT) -> Column:
    """The repository's web address: ``base`` followed by its name; null for a null name."""
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit(base), n)


def repo_link(url: Column | str, label: str = DEFAULT_LINK_LABEL) -> Column:
    """``<a href="URL" target="_blank">LABEL</a>`` with the URL escaped; null for a null URL."""
    u = F.col(url) if isinstance(url, str) else url
    return F.concat(
        F.lit('<a href="'), html_escape(u), F.lit('" target="_blank">'), F.lit(label), F.lit("</a>")
    )
