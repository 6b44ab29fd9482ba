"""Text and value helpers offered by the column mapper and the parameter transforms.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none needs a Python UDF.
"""

from __future__ import annotations

import re
import unicodedata
from typing import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def remove_special(c: Column) -> Column:
    """Keep only ASCII letters, digits and the space character."""
    return F.regexp_replace(c, r"[^A-Za-z0-9 ]", "")


def _accented_letters() -> dict[str, str]:
    """Every single accented Latin letter with the ASCII letter that it decomposes to."""
    plain = {chr(code): unicodedata.normalize("NFD", chr(code))[0] for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
    return {letter: base for letter, base in plain.items() if base.isascii() and base != letter}


def compared_name(c: Column) -> Column:
    """Text reduced to what names are compared by: A-Z and 0-9, without accents, case, blanks or punctuation.

    Composed and decomposed accents give the same letters; text of which nothing is left is null.
    """
    letters = _accented_letters()
    plain = F.upper(F.translate(c, "".join(letters), "".join(letters.values())))
    return F.nullif(F.regexp_replace(plain, "[^A-Z0-9]", ""), F.lit(""))


def only_digits(c: Column) -> Column:
    """Keep only the characters 0-9."""
    return F.regexp_replace(c, r"[^0-9]", "")


def remove_chars(c: Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def replace_text(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def truncate(c: Column, n: int) -> Column:
    """First ``n`` characters; ``n <= 0`` leaves the value unchanged (mapper rule)."""
    return c if n <= 0 else F.substring(c, 1, n)


def right(c: Column, n: int) -> Column:
    return F.right(c, F.lit(n))


def default_value(c: Column, null_value=None, empty_value=None) -> Column:
    """Replace null by ``null_value`` and blank text by ``empty_value`` (two branches)."""
    out = c
    if empty_value is not None:
        out = F.when(F.trim(c.cast("string")) == "", F.lit(empty_value)).otherwise(out)
    if null_value is not None:
        out = F.when(c.isNull(), F.lit(null_value)).otherwise(out)
    return out


def map_values(c: Column, pairs: Sequence[tuple], fallback=None, *,
               keep_original: bool = True) -> Column:
    """Map values by equality, the first matching pair winning.

    Without a fallback the original value is kept (or null when
    ``keep_original`` is false).  Null input never equals a pair and gets the
    fallback.
    """
    if not pairs:
        return c if keep_original else F.lit(fallback)
    expr = None
    for src, dst in pairs:
        expr = (F.when(c == F.lit(src), F.lit(dst)) if expr is None
                else expr.when(c == F.lit(src), F.lit(dst)))
    if fallback is not None:
        return expr.otherwise(F.lit(fallback))
    return expr.otherwise(c) if keep_original else expr


def concat_with_separator(parts: Iterable[Column], separator: str = "") -> Column:
    """Concatenate, treating null parts as empty text and always writing the separator."""
    cols = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    out = []
    for i, p in enumerate(cols):
        if i and separator:
            out.append(F.lit(separator))
        out.append(p)
    return F.concat(*out)


_TOKEN = re.compile(r"\{\{\s*([^{}]+?)\s*\}\}")

# Tokens with a value of their own: run time, run date and a fresh identifier.
SPECIAL_TOKENS = {
    "$now": F.current_timestamp,
    "$today": F.current_date,
    "$uuid": F.uuid,
}


def template(text: str, resolve=None, *, null_as_empty: bool = False) -> Column:
    """Text template ``'literal {{column}} literal'`` as a concatenation.

    Literals and referenced columns are joined with ``concat``, so the result is
    null when any referenced value is null.  A template that is a single token
    keeps the column's own type.  ``{{$now}}``, ``{{$today}}`` and
    ``{{$uuid}}`` give the query's time, date and a fresh identifier.  With
    ``null_as_empty`` (the parameter-value form) a null value counts as empty
    text in a template that mixes literals and values.
    """
    resolve = resolve or (lambda name: F.col("`" + name.replace("`", "``") + "`"))
    parts, pos = [], 0
    for m in _TOKEN.finditer(text):
        if m.start() > pos:
            parts.append(F.lit(text[pos:m.start()]))
        name = m.group(1)
        parts.append(("col", SPECIAL_TOKENS[name]() if name in SPECIAL_TOKENS else resolve(name)))
        pos = m.end()
    if pos < len(text):
        parts.append(F.lit(text[pos:]))
    if len(parts) == 1 and isinstance(parts[0], tuple):
        return parts[0][1]
    def part(p):
        if not isinstance(p, tuple):
            return p
        text_value = p[1].cast("string")
        return F.coalesce(text_value, F.lit("")) if null_as_empty else text_value

    return F.concat(*[part(p) for p in parts])


# Parameter-value transforms.  Unlike the mapper's helpers these follow
# Unicode rules: white space and digits are judged by Unicode properties.

def unicode_trim(c: Column) -> Column:
    """Strip all leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def unicode_digits(c: Column) -> Column:
    """Keep only characters that are decimal digits in any script."""
    return F.regexp_replace(c, r"(?U)\D", "")


def remove_specials_keep_space(c: Column) -> Column:
    """Keep ASCII letters, digits 0-9 and any Unicode white space."""
    return F.regexp_replace(c, r"(?U)[^a-zA-Z0-9\s\x1c-\x1f]", "")


def cut(c: Column, length: int) -> Column:
    """First ``length`` characters; a length of 0 gives empty text."""
    return F.substring(c, 1, max(length, 0)) if length > 0 else F.when(c.isNotNull(), F.lit(""))


TRANSFORMS = {
    "upper": lambda c, **_: F.upper(c),
    "lower": lambda c, **_: F.lower(c),
    "trim": lambda c, **_: unicode_trim(c),
    "digits_only": lambda c, **_: unicode_digits(c),
    "remove_specials": lambda c, **_: remove_specials_keep_space(c),
    "replace": lambda c, old="", new="", **_: replace_text(c, old, new),
    "truncate": lambda c, length=0, **_: cut(c, int(length)),
    "remove_chars": lambda c, chars="", **_: remove_chars(c, chars),
}


def apply_transforms(c: Column, transforms: Sequence[str | dict]) -> Column:
    """Apply a chain of named transforms in order; null stays null."""
    out = c
    for t in transforms:
        name, args = (t, {}) if isinstance(t, str) else (t["type"], {k: v for k, v in t.items() if k != "type"})
        if name not in TRANSFORMS:
            raise ValueError(f"unknown transform {name!r}")
        out = TRANSFORMS[name](out, **args)
    return out
