"""Title expressions: display form, namespace prefixes and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace numbers used by the jobs.
NS_ARTICLE, NS_TALK, NS_USER, NS_USER_TALK, NS_PROJECT = 0, 1, 2, 3, 4
NS_TEMPLATE, NS_CATEGORY, NS_DRAFT = 10, 14, 118

# Prefix of a full title by namespace number; other namespaces use "<n>:".
NAMESPACE_PREFIXES = {
    0: "",
    1: "Talk:",
    2: "User:",
    3: "User talk:",
    4: "Wikipedia:",
    10: "Template:",
    14: "Category:",
    118: "Draft:",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_title(c: Column | str) -> Column:
    """Stored title to display form: every underscore becomes a space."""
    return F.translate(_col(c), "_", " ")


def namespace_prefix(ns: Column | str) -> Column:
    """Prefix of a full title for a namespace number column."""
    ns = _col(ns)
    expr = None
    for number, prefix in NAMESPACE_PREFIXES.items():
        expr = (F.when(ns == number, F.lit(prefix)) if expr is None
                else expr.when(ns == number, F.lit(prefix)))
    return expr.otherwise(F.concat(ns.cast("string"), F.lit(":")))


def full_title(ns: Column | str, title: Column | str) -> Column:
    """Namespace prefix plus the display form of a stored title."""
    return F.concat(namespace_prefix(ns), display_title(title))


def fold(c: Column | str) -> Column:
    """Case- and accent-insensitive form (Unicode primary strength)."""
    return F.collate(_col(c), "UNICODE_CI_AI")


def titles_equivalent(a: Column | str, b: Column | str) -> Column:
    """Equal ignoring case and accents, but not spaces or punctuation."""
    return fold(a) == fold(b)
