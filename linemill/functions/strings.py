"""Column expressions for strict string parsing."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, expr, lit, lower, regexp_extract_all

# Characters removed by trimming: ASCII control characters 0x00-0x1F and the space.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def as_integer(name: str) -> Column:
    """Cast a string column to bigint; return null unless it is digits with an optional sign."""
    return expr(
        rf"if(`{name}` rlike r'^[+-]?[0-9]+\z', try_cast(`{name}` AS bigint), null)"
    )


def trim_and_lower(name: str) -> Column:
    """Trim and lowercase a string column, preserving accents."""
    return lower(btrim(name, lit(TRIM_CHARS)))


def without_trailing_commas(name: str) -> Column:
    """Strip trailing empty fields from a comma-separated line."""
    return expr(f"trim(TRAILING ',' FROM `{name}`)")


def split_and_trim(name: str, delimiters: str) -> Column:
    """Split a string column on line breaks and delimiter characters, then trim each token.

    Empty tokens are dropped before trimming, so a whitespace-only token is kept as ``''``.
    """
    separators = set(delimiters) | set("\r\n")
    non_sep = f"[^{_regex_escape(separators)}]"
    non_blank = f"[^{_regex_escape(separators | set(TRIM_CHARS))}]"
    pad_chars = set(TRIM_CHARS) - separators
    pad = f"[{_regex_escape(pad_chars)}]*+" if pad_chars else ""
    return regexp_extract_all(
        name, lit(f"(?={non_sep}){pad}({non_sep}*{non_blank}|){pad}"), 1
    )


def tab_separated(*columns: str | Column) -> Column:
    """Concatenate columns with tab separators, without quoting."""
    return concat_ws("\t", *columns)


def _regex_escape(characters: Iterable[str]) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in sorted(characters))
