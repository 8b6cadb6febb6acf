"""Text expressions: space tokenisation and Python-literal formatting of word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isprintable() rejects: Unicode categories Cc, Cf, Cs, Co,
# Cn, Zl, Zp and Zs, except the ASCII space.
_NON_PRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def space_tokens(text: Column | str) -> Column:
    """Split text at every U+0020 space and nowhere else.

    Every piece is a token: leading, trailing and doubled spaces give empty tokens and an
    empty line gives one empty token. Tabs, no-break spaces, case and punctuation stay
    inside tokens.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, " ", -1)


def _hex_escape(ch: Column) -> Column:
    code = F.ascii(ch)
    digits = F.lower(F.hex(code))
    return (F.when(code <= 0xFF, F.concat(F.lit("\\x"), F.lpad(digits, 2, "0")))
             .when(code <= 0xFFFF, F.concat(F.lit("\\u"), F.lpad(digits, 4, "0")))
             .otherwise(F.concat(F.lit("\\U"), F.lpad(digits, 8, "0"))))


def python_quote(text: Column | str) -> Column:
    """The quote Python's ``repr`` picks: ``"`` when the text holds an apostrophe and no
    double quote, else ``'``."""
    text = F.col(text) if isinstance(text, str) else text
    double = (F.instr(text, "'") > 0) & (F.instr(text, '"') == 0)
    return F.when(double, F.lit('"')).otherwise(F.lit("'"))


def python_common_escapes(text: Column | str, quote: Column) -> Column:
    """Backslash, the chosen quote, tab, LF and CR escaped the way ``repr`` does."""
    text = F.col(text) if isinstance(text, str) else text
    body = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    body = F.when(quote == "'", F.replace(body, F.lit("'"), F.lit("\\'"))).otherwise(body)
    body = F.replace(body, F.lit("\t"), F.lit("\\t"))
    body = F.replace(body, F.lit("\n"), F.lit("\\n"))
    return F.replace(body, F.lit("\r"), F.lit("\\r"))


def python_hex_escapes(body: Column | str) -> Column:
    """Remaining non-printable characters as ``\\x``, ``\\u`` or ``\\U`` hex escapes.

    Only text holding such a character takes the per-character path.
    """
    body = F.col(body) if isinstance(body, str) else body
    escaped_chars = F.array_join(
        F.transform(F.split(body, ""),
                    lambda ch: F.when(ch.rlike(_NON_PRINTABLE), _hex_escape(ch)).otherwise(ch)),
        "")
    return F.when(body.rlike(_NON_PRINTABLE), escaped_chars).otherwise(body)


def python_str_literal(text: Column | str) -> Column:
    """The text as Python's ``repr`` of a ``str`` writes it, quotes included.

    Single quotes, or double quotes when the text holds an apostrophe and no double
    quote. Backslashes and the chosen quote are escaped; tab, CR and LF become ``\\t``,
    ``\\r`` and ``\\n``; other non-printable characters become ``\\x``, ``\\u`` or
    ``\\U`` hex escapes.
    """
    quote = python_quote(text)
    return F.concat(quote, python_hex_escapes(python_common_escapes(text, quote)), quote)


def python_pair_literal(word: Column | str, count: Column | str) -> Column:
    """The line Python prints for the tuple ``(word, count)``, e.g. ``('cat', 3)``."""
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("("), python_str_literal(word), F.lit(", "),
                    count.cast("string"), F.lit(")"))
