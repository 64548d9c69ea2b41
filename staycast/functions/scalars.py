"""SQL expression helpers for literals, string trimming and numeric parsing."""

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ()+.,%-]*")
_TRIM_CHARS = " \t\r\n"
_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def text(value: str) -> str:
    """Build a string literal. Values with special characters are hex-encoded to prevent SQL injection."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def string_literals(values: Iterable[str]) -> str:
    """Build comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(text(value) for value in values)


def quoted(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def name_at(names: Iterable[str], index: str) -> str:
    """Look up a name by zero-based index."""
    return f"array({string_literals(names)})[{index}]"


def number_at(values: Iterable[float | None], index: str) -> str:
    """Look up a number by zero-based index."""
    return f"array({', '.join(map(double, values))})[{index}]"


def flag(condition: str) -> str:
    """Convert a condition to 1 if true, or 0 if false or null."""
    return f"IF({condition}, 1, 0)"


def is_finite(value: str) -> str:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < {double(math.inf)})"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def correlation(left: str, right: str) -> str:
    """Compute the Pearson correlation over rows where both values are non-null, or null if either is constant."""
    x = f"IF({right} IS NULL, NULL, {left})"
    y = f"IF({left} IS NULL, NULL, {right})"
    coefficient = (
        f"try_divide(covar_pop({left}, {right}), stddev_pop({x}) * stddev_pop({y}))"
    )
    clamped = "1D" if left == right else f"greatest(least({coefficient}, 1D), -1D)"
    return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {clamped}, NULL)"


def trimmed(value: str) -> str:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return f"btrim({value}, {text(_TRIM_CHARS)})"


def matches_trimmed(value: str, pattern: str) -> str:
    """Check whether the trimmed string fully matches the regular expression."""
    anchored_pattern = rf"\A[{_TRIM_CHARS}]*+{pattern}[{_TRIM_CHARS}]*+\z"
    return f"({value} RLIKE {text(anchored_pattern)})"


def equals_ignoring_case(value: str, literal: str) -> str:
    anchored_pattern = rf"(?iu)\A{re.escape(literal)}\z"
    return f"({value} RLIKE {text(anchored_pattern)})"


def number_of(value: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid. A plain cast would accept '1.5d' and 'inf'."""
    # Modulo infinity maps overflow to NaN and leaves finite values unchanged, so the string is parsed only once.
    parsed = f"nanvl(try_cast({value} AS DOUBLE) % {double(math.inf)}, NULL)"
    return f"IF({matches_trimmed(value, _DECIMAL)}, {parsed}, NULL)"


def integer_of(value: str) -> str:
    """Parse a string as a 32-bit integer, or null if invalid."""
    return f"IF({matches_trimmed(value, _INTEGER)}, try_cast({value} AS INT), NULL)"
