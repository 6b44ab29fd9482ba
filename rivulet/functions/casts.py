"""Safe casts that yield null instead of failing.

The integer rule used by the mapper, the bulk load and unpivot: text is trimmed
and read as a decimal number (exponent form accepted), then rounded half away
from zero and range-checked, so ``'2.5' -> 3``, ``'12.000' -> 12``,
``'1e2' -> 100`` while ``'2,5'``, ``'abc'`` and ``''`` give null.  Doubles are
rounded half to even (``rint``), like the SQL engines that the rule mirrors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale large enough that rounding at this precision never changes the integer
# result; 20 integer digits still exceed every integer type's range.
_DECIMAL_TEXT = "decimal(38,18)"

# Plain and exponent numbers; type suffixes, 'nan' and 'inf' are not numbers here.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Year, month and day in full, alone or before a time.
_FULL_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"

# Type names accepted by the mapper's optional cast, with their Spark types.
CAST_TYPES = {
    "string": T.StringType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.DoubleType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
}


def text_to_integer(c: Column, target: str = "int") -> Column:
    """Trimmed text -> integer, rounding half away from zero; null when not a number."""
    number = F.trim(c.cast("string")).try_cast(_DECIMAL_TEXT)
    return F.round(number, 0).try_cast(target)


def text_to_double(c: Column) -> Column:
    """Trimmed text -> double; null when not a number ('2,5', 'abc', '')."""
    t = F.trim(c.cast("string"))
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def decimal_text_to_double(c: Column) -> Column:
    """Trimmed text with '.' or ',' as decimal mark -> double, null when not a number."""
    return text_to_double(F.regexp_replace(c, ",", "."))


def to_integer(c: Column, source_type: T.DataType, target: str = "int") -> Column:
    """Integer cast following the rounding rule for the source type."""
    if isinstance(source_type, (T.DoubleType, T.FloatType)):
        return F.rint(c).try_cast(target)
    if isinstance(source_type, T.DecimalType):
        return F.round(c, 0).try_cast(target)
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast(target)
    return text_to_integer(c, target)


def safe_cast(c: Column, type_name: str, source_type: T.DataType | None = None) -> Column:
    """Cast that gives null on failure, for the mapper's six type names."""
    name = type_name.lower()
    if name not in CAST_TYPES:
        raise ValueError(f"unknown cast type {type_name!r}; expected one of {sorted(CAST_TYPES)}")
    if name in ("integer", "bigint"):
        target = "int" if name == "integer" else "bigint"
        return to_integer(c, source_type or T.StringType(), target)
    if name in ("float", "double"):
        if source_type is None or isinstance(source_type, T.StringType):
            return text_to_double(c)
        return c.try_cast("double")
    if name in ("date", "datetime") and (source_type is None or isinstance(source_type, T.StringType)):
        t = F.trim(c)
        moment = F.when(t.rlike(_FULL_DATE), t.try_cast("timestamp_ntz"))
        return moment.cast("date") if name == "date" else moment
    return c.try_cast(CAST_TYPES[name])


def first_date(c: Column, patterns=("yyyy-MM-dd", "dd/MM/yyyy", "yyyyMMdd")) -> Column:
    """Date from the first pattern that parses; impossible dates give null."""
    t = F.trim(c)
    return F.coalesce(*[F.try_to_date(t, p) for p in patterns])


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Round a double to ``scale`` decimals, ties away from zero.

    The value is scaled by ``10**scale``, rounded to a whole number half away
    from zero and scaled back, the rule SQL engines apply to doubles.
    """
    factor = float(10 ** scale)
    return F.round(c * F.lit(factor), 0) / F.lit(factor)
