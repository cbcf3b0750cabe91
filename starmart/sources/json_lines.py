"""Strict JSON loading of raw line-delimited records into typed staging rows.

Input is a DataFrame of raw lines, ``(path, line_no, line)``: one row per text
line of a source object. Every non-blank line must be exactly one JSON
object. Column *i* of the target takes the value at JSON path *i* (the path
mapping), or, when loading by name, the value of the key spelled exactly like
the column. Parsing uses Spark's VARIANT type, so it stays JVM-side and
vectorised; nothing leaves the executors.

Two modes:

* ``load_json_lines(..., fail_on_bad=True)``: a malformed line or a value
  that does not convert fails the whole job, so an append writes nothing.
* ``split_json_lines(...)``: returns good rows and a quarantine of bad lines
  with a reason, so a load can proceed without them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import from_epoch_millis
from ..functions.convert import convert, strict
from ..schemas import TableSpec

# A JSON path: '$' followed by '.name', "['name']", '["name"]' or '[index]' steps.
_PATH_RE = re.compile(
    r"""^\$(?:\.[A-Za-z_][A-Za-z0-9_]*|\['(?:[^'\\]|\\.)*'\]|\["(?:[^"\\]|\\.)*"\]|\[[0-9]+\])*$"""
)
PATH_PATTERN = _PATH_RE.pattern


def is_valid_json_path(path: str | None) -> bool:
    return path is not None and bool(_PATH_RE.match(path))


def name_paths(spec: TableSpec) -> list[str]:
    """Paths that match top-level keys to column names exactly."""
    return ["$['" + c.replace("'", "\\'") + "']" for c in spec.columns]


def blank_line(line: Column) -> Column:
    """Empty or white-space-only lines, which loads skip."""
    return line.rlike(r"^\s*$")


def _is_object_text(line: Column) -> Column:
    # Valid JSON whose first non-blank character is '{' is an object.
    return F.ltrim(F.regexp_replace(line, r"^\s+", "")).startswith("{")


_END = "~end~"


def _enclosed(line: Column) -> Column:
    """The line as the first element of an array that ends with a marker.

    JSON parsers stop after the first value of a text. Text after the object on a line would
    go unnoticed, but here it takes the marker's place or breaks the array.
    """
    return F.concat(F.lit("["), line, F.lit(f',"{_END}"]'))


def _is_one_object(v: Column, line: Column) -> Column:
    """Whether an enclosed line holds one JSON object and nothing else."""
    end = F.try_variant_get(v, "$[1]", "string")
    return _is_object_text(line) & F.coalesce(end == _END, F.lit(False))


def _typed_columns(v: Column, spec: TableSpec, paths: list[str]) -> list[tuple[str, Column, Column]]:
    out = []
    for field, path in zip(spec.schema.fields, paths):
        text = F.variant_get(v, f"$[0]{path[1:]}", "string")
        if isinstance(field.dataType, T.TimestampNTZType):
            ms, problem = convert(text, T.StringType(), T.LongType())
            value = from_epoch_millis(ms)
        else:
            value, problem = convert(text, T.StringType(), field.dataType)
        out.append((field.name, value, problem))
    return out


def _check_paths(spec: TableSpec, paths: list[str]) -> None:
    if len(paths) != len(spec.columns):
        raise ValueError(
            f"{len(paths)} JSON paths for {len(spec.columns)} columns of {spec.name}"
        )
    bad = [p for p in paths if not is_valid_json_path(p)]
    if bad:
        raise ValueError(f"malformed JSON paths: {bad}")


def load_json_lines(
    lines: DataFrame,
    spec: TableSpec,
    paths: list[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """All-or-nothing load: typed rows, or a failing job on any bad line.

    ``keep`` names columns of ``lines`` to keep behind the typed ones.
    """
    _check_paths(spec, paths)
    src = lines.where(~blank_line(F.col("line")))
    v = F.parse_json(_enclosed(F.col("line")))  # fails the job on malformed text
    not_object = F.when(
        ~_is_one_object(v, F.col("line")),
        F.raise_error(F.concat(F.lit("not one JSON object: "), F.col("path"))),
    )
    cols = [
        strict(value, F.coalesce(problem, not_object), name).alias(name)
        for name, value, problem in _typed_columns(v, spec, paths)
    ]
    return src.select(*cols, *keep)


def json_objects(lines: DataFrame) -> DataFrame:
    """The lines that are exactly one JSON object, with the parsed ``object``."""
    parsed = lines.withColumn("_v", F.try_parse_json(_enclosed(F.col("line"))))
    good = parsed.where(_is_one_object(F.col("_v"), F.col("line")))
    return good.withColumn("object", F.variant_get("_v", "$[0]", "variant")).drop("_v")


def split_json_lines(
    lines: DataFrame, spec: TableSpec, paths: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Good rows (with ``path``, ``line_no``) and quarantined bad lines.

    The quarantine has ``path, line_no, line, reason``. Every non-blank line
    lands in exactly one of the two.
    """
    _check_paths(spec, paths)
    parsed = _with_reason(lines, spec, paths)
    return _good_and_bad(parsed, [value.alias(name) for name, value, _ in _typed_columns(F.col("_v"), spec, paths)])


def write_json_lines(
    lines: DataFrame, spec: TableSpec, paths: list[str], folder: str
) -> tuple[DataFrame, DataFrame]:
    """As ``split_json_lines``, but each line is parsed once and written to ``folder``.

    Both results read what was written.
    """
    _check_paths(spec, paths)
    typed = [value.alias(name) for name, value, _ in _typed_columns(F.col("_v"), spec, paths)]
    parsed = _with_reason(lines, spec, paths)
    good = F.when(F.col("_reason").isNull(), F.struct(*typed)).alias("_good")
    parsed.select("path", "line_no", "line", "_reason", good).write.parquet(folder)
    written = lines.sparkSession.read.parquet(folder)
    return _good_and_bad(written, [F.col(f"_good.{name}") for name in spec.columns])


def _with_reason(lines: DataFrame, spec: TableSpec, paths: list[str]) -> DataFrame:
    """The non-blank lines with their parsed value ``_v`` and why they are bad, ``_reason``."""
    v = F.try_parse_json(_enclosed(F.col("line")))
    typed = _typed_columns(F.col("_v"), spec, paths)
    problems = [
        F.when(p.isNotNull(), F.concat(F.lit(f"{name}: "), p)) for name, _, p in typed
    ]
    reason = (
        F.when(F.col("_v").isNull(), F.lit("malformed JSON"))
        .when(~_is_one_object(F.col("_v"), F.col("line")), F.lit("not one JSON object"))
        .otherwise(F.coalesce(*problems))
    )
    return lines.where(~blank_line(F.col("line"))).withColumn("_v", v).withColumn("_reason", reason)


def _good_and_bad(parsed: DataFrame, values: list[Column]) -> tuple[DataFrame, DataFrame]:
    good = parsed.where(F.col("_reason").isNull()).select(
        *values,
        F.col("path"),
        F.col("line_no").cast("int").alias("line_no"),
    )
    bad = parsed.where(F.col("_reason").isNotNull()).select(
        "path", F.col("line_no").cast("int").alias("line_no"), "line",
        F.col("_reason").alias("reason"),
    )
    return good, bad


def file_body_lines(files: DataFrame, body: str = "body") -> DataFrame:
    """Raw files ``(path, body)`` to raw lines ``(path, line_no, line)``."""
    return files.select(
        "path",
        F.posexplode(F.split(F.col(body), "\n")).alias("_pos", "line"),
    ).select("path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
