"""Plain-Python models of JVM text behaviour, used as test oracles."""

import math
from decimal import Decimal


def java_double_text(x: float) -> str:
    """Shortest round-trip digits in Java's Double.toString layout."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    shortest = repr(x)
    if len(Decimal(shortest).as_tuple().digits) == 1:
        # Java always prints two significant digits, choosing the nearer one.
        shortest = "%.1e" % x
    sign, digits, exponent = Decimal(shortest).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    exp = exponent + len(digits) - 1
    prefix = "-" if sign else ""
    if -3 <= exp < 7:
        if exp >= 0:
            padded = text.ljust(exp + 1, "0")
            frac = padded[exp + 1:] or "0"
            return f"{prefix}{padded[:exp + 1]}.{frac}"
        return f"{prefix}0.{'0' * (-exp - 1)}{text}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{exp}"


def java_space_split(s: str) -> list:
    """String.split(" "): trailing empty tokens removed."""
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 0:
        if len(parts) == 1 and s == "":
            break
        parts.pop()
    return parts
