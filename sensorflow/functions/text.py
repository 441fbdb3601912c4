"""Text forms that must equal what JVM code prints and splits.

All functions build Spark column expressions, so they run inside whole-stage code
generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A Java ``Double.toString`` result with at most this many significant digits is
# already the shortest text that reads back to the same double.
_FAST_DIGITS = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a JVM ``String.trim`` removes: every code point up to U+0020.
_JVM_TRIM_CHARS = "".join(chr(i) for i in range(0x21))


def jvm_trim(c: Column | str) -> Column:
    """Strip code points U+0000..U+0020 at both ends (tabs included, U+00A0 kept)."""
    return F.btrim(_col(c), F.lit(_JVM_TRIM_CHARS))


def jvm_space_split(c: Column | str) -> Column:
    """Split on every single space the way ``String.split(" ")`` does.

    Trailing empty tokens are dropped, so a line of spaces gives no token, an empty
    line gives one empty token, and leading or doubled spaces give empty tokens.
    Tabs and every other character stay inside tokens.
    """
    value = _col(c)
    return (F.when(value == "", F.array(F.lit("")))
            .when(value.rlike("^ +$"), F.array().cast("array<string>"))
            .otherwise(F.split(F.regexp_replace(value, " +$", ""), " ", -1)))


def _java_form_of_scientific(s: Column) -> Column:
    """Turn ``format_string('%.nE')`` output such as ``-1.250E-04`` into Java's form."""
    pattern = r"^(-?)([0-9])\.?([0-9]*)E([+-][0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    lead = F.regexp_extract(s, pattern, 2)
    rest = F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", "")
    exp = F.regexp_extract(s, pattern, 4).cast("int")
    digits = F.concat(lead, rest)
    n = F.length(digits)
    padded = F.rpad(digits, F.greatest(n, exp + 1), F.lit("0"))
    int_part = F.substring(padded, F.lit(1), exp + 1)
    frac = padded.substr(exp + 2, F.greatest(F.length(padded) - exp - 1, F.lit(0)))
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    plain_pos = F.concat(int_part, F.lit("."), frac)
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci = F.concat(lead, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest),
                   F.lit("E"), exp.cast("string"))
    body = (F.when((exp >= 0) & (exp < 7), plain_pos)
            .when((exp < 0) & (exp >= -3), plain_neg)
            .otherwise(sci))
    return F.concat(sign, body)


def jvm_double_text(c: Column | str) -> Column:
    """Text of a double as the JVM prints it, with the shortest round-trip digits.

    ``30.0``, ``21.95``, ``1.0E7``, ``1.0E-4``, ``NaN``, ``Infinity``. Spark's cast
    already gives this form; in the rare case where it prints 16 or 17 digits although
    fewer read back to the same value, the shortest correctly rounded candidate wins.
    """
    x = _col(c).cast("double")
    fast = x.cast("string")
    mantissa = F.regexp_replace(fast, r"^-|E.*$", "")
    significant = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "^0+|0+$", "")
    # Java prints at least two significant digits (d.d), so precision starts at 1.
    shortest_sci = F.coalesce(*[
        F.when(F.format_string(f"%.{precision}E", x).cast("double") == x,
               F.format_string(f"%.{precision}E", x))
        for precision in range(1, 17)
    ])
    # Binding the candidate once through a lambda keeps the generated code small; the
    # lambda only runs for the rare values that need it.
    slow = F.coalesce(F.get(F.transform(F.array(shortest_sci), _java_form_of_scientific), 0),
                      fast)
    # A text of at most 16 characters holds at most 15 digits; only longer ones are
    # inspected digit by digit.
    simple = ((F.length(fast) <= _FAST_DIGITS + 1) | F.isnan(x) | (x == float("inf"))
              | (x == float("-inf")) | (F.length(significant) <= _FAST_DIGITS))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(simple, fast).otherwise(slow)


def reading_record_text(id_col: Column | str, time_text: Column | str,
                        temperature: Column | str) -> Column:
    """``SensorReading(<id>,<time>,<temperature>)`` with no spaces added."""
    return F.concat(F.lit("SensorReading("), _col(id_col), F.lit(","), _col(time_text),
                    F.lit(","), jvm_double_text(temperature), F.lit(")"))


def labelled_line(label: str, text: Column | str) -> Column:
    """The print form ``<label>> <text>``."""
    return F.concat(F.lit(f"{label}> "), _col(text))
