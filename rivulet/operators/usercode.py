"""User-supplied code: table functions, parameterised SQL scripts and per-row sub-flows."""

from __future__ import annotations

import re
from contextlib import contextmanager
from typing import Any, Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_user_code(df: DataFrame, fn: Callable[[DataFrame], Any], *,
                    schema: T.StructType | str | None = None) -> DataFrame:
    """Run ``fn(df)`` and turn its result into the step's output.

    The result may be a DataFrame (used as is), SQL text (run with the input
    bound as ``{input}``), ``None`` (the input passes unchanged), a dict (one
    row) or a list of dicts (rows).  Records are small by nature: they are the
    user's own values, not a copy of the input.
    """
    spark = df.sparkSession
    result = fn(df)
    if result is None:
        return df
    if isinstance(result, DataFrame):
        return result
    if isinstance(result, str):
        return spark.sql(result, input=df)
    if isinstance(result, dict):
        return spark.createDataFrame([result], schema) if schema else spark.createDataFrame([result])
    if isinstance(result, list):
        if not result:
            if schema is None:
                raise ValueError("an empty list of records needs a schema")
            return spark.createDataFrame([], schema)
        return spark.createDataFrame(result, schema) if schema else spark.createDataFrame(result)
    raise TypeError(f"user code returned an unsupported value of type {type(result).__name__}")


_INTERPOLATION = re.compile(r"\{\s*[A-Za-z_][A-Za-z0-9_]*\s*\}")
_QUERY = re.compile(r"\s*(select|with)\b", re.I)
# Functions that call any Java method, and so could change the session or the machine; IDENTIFIER could spell their names.
_JAVA_CALL = re.compile(r"\b(reflect|java_method|try_reflect|identifier)`?\s*\(", re.I)
_FILES_BY_PATH = "spark.sql.runSQLOnFiles"
_BY_PATH = re.compile(r"\b\w+`?\s*\.\s*`[^`]*[/:]")
_NOT_CODE = re.compile(
    r"""(?P<quoted>'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`(?:[^`]|``)*`)|--[^\n]*|/\*.*?\*/""", re.S)


def _code_only(text: str) -> str:
    """The text at the same length, with comments blanked and quoted text as letters."""
    return _NOT_CODE.sub(lambda m: ("x" if m["quoted"] else " ") * len(m[0]), text)


def split_statements(script: str) -> list[str]:
    """Statements of a script split on ``;`` outside quotes and comments."""
    masked, out, start = _code_only(script) + ";", [], 0
    for end in (i for i, ch in enumerate(masked) if ch == ";"):
        if masked[start:end].strip():
            out.append(script[start:end].strip())
        start = end + 1
    return out


def run_sql_script(spark: SparkSession, script: str, params: dict | None = None,
                   output_columns: Sequence[str] | None = None) -> DataFrame:
    """Run a SQL script whose last statement is a query, with named bindings.

    Parameters are bound as values through ``:name`` markers and never pasted
    into the text; a script with ``{name}`` interpolation is refused.  When
    ``output_columns`` is given, the result's names must match it
    case-insensitively and in order.
    """
    if _INTERPOLATION.search(_code_only(script)):
        raise ValueError("text interpolation of parameters is not allowed; use :name bindings")
    statements = split_statements(script)
    if not statements:
        raise ValueError("empty script")
    last = statements[-1]
    if not _QUERY.match(_code_only(last)):
        raise ValueError("the last statement must be a query (SELECT or WITH)")
    params = params or {}
    for stmt in statements[:-1]:
        # commands (views, settings) run when issued; a query here has no consumer
        used = {k: v for k, v in params.items() if re.search(rf":{k}\b", stmt)}
        spark.sql(stmt, args=used or None)
    used = {k: v for k, v in params.items() if re.search(rf":{k}\b", last)}
    df = spark.sql(last, args=used or None)
    if output_columns is not None:
        got = [c.lower() for c in df.columns]
        want = [c.lower() for c in output_columns]
        if got != want:
            raise ValueError(f"result columns {df.columns} do not match the declared {list(output_columns)}")
    return df


def check_read_only(query: str) -> str:
    """Validate that an ad-hoc text is one statement starting with SELECT or WITH.

    Comments and quoted text may hold anything.  Returns the text as written, without
    a closing semicolon, or raises ``ValueError``.
    """
    masked = _code_only(query).rstrip("; \t\r\n")
    if ";" in masked:
        raise ValueError("only one statement is allowed")
    if not _QUERY.match(masked):
        raise ValueError("the query must start with SELECT or WITH")
    with_names = _NOT_CODE.sub(lambda m: m[0] if m[0][0] == "`" else " ", query)
    if _JAVA_CALL.search(with_names):
        raise ValueError("functions that call Java methods are not allowed")
    return query[:len(masked)]


@contextmanager
def _no_files_by_path(spark: SparkSession) -> Iterator[None]:
    """While it lasts, a query can name tables and views only, not files by their path."""
    before = spark.conf.get(_FILES_BY_PATH, "true")
    spark.conf.set(_FILES_BY_PATH, "false")
    try:
        yield
    finally:
        spark.conf.set(_FILES_BY_PATH, before)


def guarded_select(spark: SparkSession, query: str, max_rows: int = 500) -> DataFrame:
    """Run a read-only query, keep at most ``max_rows`` rows and flag truncation.

    Reads at most ``max_rows + 1`` rows to decide ``truncated``, which is the
    same on every returned row.  The text must also parse as a subquery, which no
    statement that writes does, and may neither call Java methods nor name files by
    their path; otherwise ``ValueError`` is raised before any read.
    """
    text = check_read_only(query)
    with _no_files_by_path(spark):
        try:
            spark.sql(f"SELECT * FROM (\n{text}\n) LIMIT 0")
            df = spark.sql(text)
        except ParseException as error:
            raise ValueError("the text is not a query that only reads") from error
        except AnalysisException as error:
            if _BY_PATH.search(_NOT_CODE.sub(lambda m: m[0] if m[0][0] == "`" else " ", text)):
                raise ValueError("files can't be read by their path") from error
            raise
    truncated = df.limit(max_rows + 1).count() > max_rows
    return df.limit(max_rows).withColumn("truncated", F.lit(truncated))


def map_rows(df: DataFrame, fn: Callable[[dict], dict], output_schema: T.StructType, *,
             on_error: str = "fail_fast", max_rows: int | None = None) -> DataFrame:
    """Run a per-row sub-flow ``fn(row) -> dict`` on every row, in parallel.

    Rows are processed in Arrow batches on the executors; ``fn`` gets plain Python
    values, so whole numbers stay exact beside nulls.
    The output has ``row_index`` (rising in input order, so sorting by it
    restores the input order), ``ok``, ``error`` and the ``output_schema``
    fields.  ``fail_fast`` stops the job at the first failing row,
    ``continue`` drops failing rows and ``collect`` keeps them with
    ``ok = false`` and the error text.  ``max_rows`` refuses inputs with more
    rows before any work starts.
    """
    if on_error not in ("fail_fast", "continue", "collect"):
        raise ValueError("on_error must be fail_fast, continue or collect")
    if max_rows is not None and df.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"the input has more than {max_rows} rows")
    names = list(df.columns)
    indexed = df.select(F.monotonically_increasing_id().alias("row_index"), *names)
    out_schema = T.StructType([T.StructField("row_index", T.LongType()),
                               T.StructField("ok", T.BooleanType()),
                               T.StructField("error", T.StringType()),
                               *output_schema.fields])
    out_names = [f.name for f in output_schema.fields]

    arrow_schema = df.sparkSession.createDataFrame([], out_schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                idx = row.pop("row_index")
                try:
                    res = fn(row) or {}
                    records.append({"row_index": idx, "ok": True, "error": None,
                                    **{n: res.get(n) for n in out_names}})
                except Exception as exc:
                    if on_error == "fail_fast":
                        raise
                    if on_error == "collect":
                        records.append({"row_index": idx, "ok": False,
                                        "error": f"{type(exc).__name__}: {exc}",
                                        **{n: None for n in out_names}})
            yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)

    return indexed.mapInArrow(run, out_schema)
