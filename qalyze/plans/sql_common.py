"""Pieces shared by the reference SQL texts (DuckDB dialect)."""

# White space as the jobs define it: \s, vertical tab, Unicode separators, U+001C..U+001F, U+0085.
DUCK_WS = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"


def duck_strip(expr: str) -> str:
    """DuckDB expression removing leading and trailing white space from ``expr``."""
    return f"regexp_replace({expr}, '^{DUCK_WS}+|{DUCK_WS}+$', '', 'g')"


def duck_collapse(expr: str) -> str:
    """DuckDB expression collapsing white-space runs to one space and stripping the ends."""
    return f"trim(regexp_replace({expr}, '{DUCK_WS}+', ' ', 'g'))"
