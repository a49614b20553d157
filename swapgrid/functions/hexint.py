"""Exact 256-bit ABI words as decimal text, with Spark built-in expressions only.

A Swap log's amounts are 256-bit words (64 hex digits).  Nearly all are below
2^120, where two ``conv`` calls and one ``decimal(38, 0)`` product give the value.
Only a larger word is re-based, limb by limb, into ten base-10^8 digits with long
arithmetic; that branch is evaluated for such words alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 10 ** 8
DIGITS = 10         # base-10^8 digits; 2^256 < 10^80


def hex_body(col: Column) -> Column:
    """Lower-case hex text without a ``0x``/``0X`` prefix."""
    return F.lower(F.regexp_replace(col, r"^0[xX]", ""))


def hex_to_long(col: Column) -> Column:
    """Hex text (optionally ``0x``-prefixed) to bigint; NULL stays NULL, too large gives NULL."""
    body = F.regexp_replace(hex_body(col), r"^0+(?=.)", "")
    return F.when(
        (F.length(body) <= 16) & body.rlike(r"^[0-9a-f]+$"),
        F.conv(body, 16, 10).try_cast("bigint"),
    )


def abi_word(data: Column, index: int) -> Column:
    """The ``index``-th 64-digit word of ABI data text, lower-cased."""
    return F.lower(F.substring(data, 3 + 64 * index, 64))


def word_is_zero(word: Column) -> Column:
    return word.rlike(r"^0*$")


def word_is_negative(word: Column) -> Column:
    """Two's-complement sign of a 64-digit word."""
    return F.substring(word, 1, 1).isin("8", "9", "a", "b", "c", "d", "e", "f")


def complement_word(word: Column) -> Column:
    return F.translate(word, "0123456789abcdef", "fedcba9876543210")


def ordinary_value(word: str) -> Column:
    """The word in column ``word`` as ``decimal(38, 0)``, or NULL from 2^120 on."""
    high, low = (f"CAST(CAST(conv(substring(`{word}`, {at}, 15), 16, 10) AS BIGINT) AS DECIMAL(19, 0))" for at in (35, 50))
    return F.expr(f"CASE WHEN startswith(`{word}`, '{'0' * 34}') THEN {high} * {2 ** 60} + {low} END")


def _digits(word: str, add: str = "0L") -> str:
    """SQL for the base-10^8 digits of a word plus ``add``, least significant first."""
    limb = f"CAST(conv(substring({word}, 8 * j + 1, 8), 16, 10) AS BIGINT) + IF(j = 7, {add}, 0L)"
    value = f"(d * {2 ** 32}L + s.carry)"
    return (f"aggregate(sequence(0, 7), array_repeat(0L, {DIGITS}), (digits, j) -> aggregate(digits, "
            f"named_struct('carry', {limb}, 'out', CAST(array() AS ARRAY<BIGINT>)), (s, d) -> "
            f"named_struct('carry', {value} div {BASE}L, 'out', concat(s.out, array({value} % {BASE}L))), s -> s.out))")


def _joined(digits: str) -> str:
    """SQL for the decimal text of base-10^8 digits, without leading zeros ('0' for zero)."""
    padded = f"transform(reverse({digits}), d -> lpad(CAST(d AS STRING), 8, '0'))"
    return f"regexp_replace(array_join({padded}, ''), '^0+(?=.)', '')"


def word_text(word: str, add_one: str | None = None) -> Column:
    """Decimal text of the word in column ``word``, plus one where column ``add_one`` is true.

    Adding one to :func:`complement_word` gives the magnitude of a negative word.
    """
    add = f"CAST(`{add_one}` AS BIGINT)" if add_one else "0L"
    value = ordinary_value(word) + F.expr(add)
    wide = F.expr(_joined(_digits(f"`{word}`", add)))
    return F.coalesce(value.cast("string"), F.when(F.col(word).isNotNull(), wide))


def difference_text(a: str, b: str) -> Column:
    """Decimal text of a - b for two columns of lower-case unsigned words."""
    larger, smaller = _digits(f"greatest(`{a}`, `{b}`)"), _digits(f"least(`{a}`, `{b}`)")
    borrowed = (f"aggregate(zip_with({larger}, {smaller}, (x, y) -> x - y), "
                "named_struct('borrow', 0L, 'out', CAST(array() AS ARRAY<BIGINT>)), (s, d) -> "
                f"named_struct('borrow', IF(d < s.borrow, 1L, 0L), 'out', concat(s.out, array(pmod(d - s.borrow, {BASE}L)))), "
                "s -> s.out)")
    wide = F.concat(F.when(F.col(a) < F.col(b), F.lit("-")).otherwise(F.lit("")), F.expr(_joined(borrowed)))
    return F.coalesce((ordinary_value(a) - ordinary_value(b)).cast("string"),
                      F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), wide))


def negate_text(text: Column) -> Column:
    """Negate exact integer text ('0' stays '0')."""
    return F.when(text == "0", text).when(text.startswith("-"), F.substring(text, 2, 1 << 20)) \
        .otherwise(F.concat(F.lit("-"), text))
