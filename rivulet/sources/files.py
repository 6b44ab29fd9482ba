"""File and inline sources: delimited files, inline rows and the declared input model."""

from __future__ import annotations

import json
from typing import Any, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.conditions import col

# Encodings accepted for delimited files, and the name under which Spark reads each.
CSV_ENCODINGS = {
    "utf-8": "UTF-8",
    "utf-16": "UTF-16",
    "latin-1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "windows-1252": "ISO-8859-1",
    "cp1252": "ISO-8859-1",
    "ascii": "US-ASCII",
}

# Windows-1252 is Latin-1 but for the bytes 128 to 159, which stand for printed characters.
WINDOWS_BYTES = [byte for byte in range(128, 160) if bytes([byte]).decode("cp1252", "ignore")]
WINDOWS_CHARACTERS = bytes(WINDOWS_BYTES).decode("cp1252")

# Declared column types of an input model and their Spark types.
MODEL_TYPES = {
    "text": T.StringType(),
    "number": T.DoubleType(),
    "integer": T.LongType(),
    "date": T.DateType(),
    "datetime": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


class EmptyInput(ValueError):
    """A source that must yield rows yielded none."""


class MissingColumns(ValueError):
    """The input lacks columns required by its declared model."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"missing required columns: {', '.join(missing)}")
        self.missing = list(missing)


def read_csv(spark: SparkSession, path: str, delimiter: str = ",", has_header: bool = True,
             encoding: str = "utf-8", schema: T.StructType | str | None = None,
             max_rows: int | None = None, require_rows: bool = True) -> DataFrame:
    """Read delimited files with type inference (or a given schema).

    Short rows are padded with nulls (permissive mode).  The delimiter must be
    one character.  A UTF-16 file is read by one task, as it can't be cut at a
    line's bytes; other files are split.  ``require_rows`` fails on an input without rows, reading
    at most one row to find out; ``max_rows`` caps the rows returned.
    """
    if len(delimiter) != 1:
        raise ValueError("the delimiter must be a single character")
    if encoding.lower() not in CSV_ENCODINGS:
        raise ValueError(f"unsupported encoding {encoding!r}")
    reader = (spark.read.option("sep", delimiter).option("header", str(has_header).lower())
              .option("encoding", CSV_ENCODINGS[encoding.lower()]).option("mode", "PERMISSIVE")
              .option("multiLine", encoding.lower() == "utf-16"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if encoding.lower() in ("windows-1252", "cp1252"):
        df = with_windows_characters(df)
    if max_rows is not None:
        df = df.limit(max_rows)
    if require_rows and df.isEmpty():
        raise EmptyInput(f"no rows in {path}")
    return df


def with_windows_characters(df: DataFrame) -> DataFrame:
    """Names and text values read as Latin-1, with the characters that Windows-1252 has instead."""
    held = "".join(map(chr, WINDOWS_BYTES))
    names = str.maketrans(held, WINDOWS_CHARACTERS)
    return df.select(*[
        (F.translate(col(f.name), held, WINDOWS_CHARACTERS) if isinstance(f.dataType, T.StringType) else col(f.name))
        .alias(f.name.translate(names)) for f in df.schema.fields])


def inline_rows(spark: SparkSession, data: Any, schema: T.StructType | str | None = None) -> DataFrame:
    """Rows given inline: a dict is one row, a list of dicts is rows (keys united),
    a list of other values is one column ``value``; JSON text is parsed first.
    Empty input is an error."""
    if isinstance(data, str):
        if not data.strip():
            raise EmptyInput("inline data is empty")
        data = json.loads(data)
    if isinstance(data, dict):
        data = [data]
    if not isinstance(data, list) or not data:
        raise EmptyInput("inline data is empty")
    if all(isinstance(d, dict) for d in data):
        struct = schema if schema is not None else _infer_json_schema(data)
        if isinstance(struct, str):
            return spark.createDataFrame(data, struct)
        text = [(json.dumps(d, default=str),) for d in data]
        return spark.createDataFrame(text, "j string") \
            .select(F.from_json("j", struct).alias("r")).select("r.*")
    return spark.createDataFrame([(v,) for v in data], schema or _value_schema(data))


def _value_schema(values: list) -> str:
    if all(isinstance(v, bool) for v in values):
        return "value boolean"
    if all(isinstance(v, int) and not isinstance(v, bool) for v in values):
        return "value bigint"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in values):
        return "value double"
    return "value string"


def _json_type(values: list) -> T.DataType:
    present = [v for v in values if v is not None]
    if not present:
        return T.StringType()
    if all(isinstance(v, bool) for v in present):
        return T.BooleanType()
    if all(isinstance(v, int) and not isinstance(v, bool) for v in present):
        return T.LongType()
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in present):
        return T.DoubleType()
    if all(isinstance(v, dict) for v in present):
        return _infer_json_schema(present)
    if all(isinstance(v, list) for v in present):
        return T.ArrayType(_json_type([x for v in present for x in v]))
    return T.StringType()


def _infer_json_schema(records: list[dict]) -> T.StructType:
    keys: list[str] = []
    for r in records:
        for k in r:
            if k not in keys:
                keys.append(k)
    return T.StructType([T.StructField(k, _json_type([r.get(k) for r in records])) for k in keys])


def check_columns(df: DataFrame, required: Sequence[str], *, allow_extra: bool = True) -> None:
    """Fail before any job when required columns are missing (names compared
    case-insensitively); with ``allow_extra=False`` unknown columns fail too."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in have]
    if missing:
        raise MissingColumns(missing)
    if not allow_extra:
        extra = sorted(have - {c.lower() for c in required})
        if extra:
            raise ValueError(f"unknown columns: {', '.join(extra)}")


def model_schema(columns: Sequence[tuple[str, str]]) -> T.StructType:
    """Reader schema from a declared input model ``[(name, type), ...]``."""
    return T.StructType([T.StructField(n, MODEL_TYPES[t]) for n, t in columns])
