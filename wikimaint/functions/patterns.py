"""Regular expressions in Java's dialect, as Spark evaluates them.

``regexp_replace`` is always global; a pattern prefixed with
``\\A([\\s\\S]*?)`` and a replacement starting with ``$1`` replaces only
the first match. Java's ``\\s`` is ASCII-only, so Unicode white space is
spelled out in :data:`SPACE`.
"""

from __future__ import annotations

# White space: tab, line feed, vertical tab, form feed, carriage return,
# space, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space,
# ideographic space and the byte-order mark.
SPACE = r"[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
NOT_SPACE = r"[^\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

FIRST = r"\A([\s\S]*?)"


def first_only(pattern: str) -> str:
    """Pattern whose global replacement touches only the first match."""
    return FIRST + pattern


def escape_replacement(text: str) -> str:
    """Literal text for the replacement side of ``regexp_replace``."""
    return text.replace("\\", "\\\\").replace("$", "\\$")
