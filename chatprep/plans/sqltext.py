"""SQL fragments (DuckDB dialect) shared by the reference SQL of the queries."""

from chatprep.functions.text import WS_CLASS

WS = WS_CLASS


def words(x: str) -> str:
    """Number of maximal runs of non-whitespace in ``x``; null stays null."""
    return f"len(regexp_extract_all({x}, '[^{WS}]+'))"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def untag(x: str) -> str:
    return f"regexp_replace({x}, '<[^>\\n]*>', '', 'g')"


def lf(x: str, sep: str = " ") -> str:
    return f"replace({x}, chr(10), '{sep}')"


def clean(x: str) -> str:
    return strip(lf(untag(x)))


def clamp(x: str, lo: str, hi: str) -> str:
    return f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END AS DOUBLE)"
