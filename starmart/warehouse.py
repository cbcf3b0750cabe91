"""A folder of typed Parquet tables with a commit log.

Each append writes its rows into a new folder ``<root>/<table>/<write id>``
and then records the write in ``<root>/_commits``. A table is the union of
its committed folders since its last reset. This gives each append the
all-or-nothing behaviour of a warehouse statement: a write that fails or is
interrupted before its commit record is simply never read. Nothing is ever
deleted, so a restart can tell committed work from abandoned work.

Appends check the declared NOT NULL columns inside the write itself
(``raise_error``): one NULL fails the Spark job and the commit never happens.
The commit log holds one small record per write, read on the driver.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import ALL_TABLES, BY_NAME, TableSpec

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("write_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("at", T.StringType()),
    ]
)



def enforce_not_null(df: DataFrame, columns: tuple[str, ...] | list[str], table: str) -> DataFrame:
    """Fail the job on the first NULL in any of ``columns`` (checked per row)."""
    out = df
    for c in columns:
        out = out.withColumn(
            c,
            F.when(
                F.col(c).isNull(),
                F.raise_error(F.lit(f"NOT NULL violated: {table}.{c}")),
            ).otherwise(F.col(c)),
        )
    return out


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec``, cast to the declared types.

    Matched by name when the input carries every column name of the table,
    otherwise by position, as an ``INSERT INTO t SELECT ...`` would.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"{spec.name} takes {len(spec.columns)} columns, got {len(df.columns)}")
    if {c.lower() for c in df.columns} == {c.lower() for c in spec.columns}:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return df.select(
        *[F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, spec.schema.fields)]
    )


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, specs: tuple[TableSpec, ...] = ALL_TABLES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.specs = {s.name: s for s in specs}
        self.last_folder: str | None = None
        self._cached_log: list[dict] | None = None

    # ------------------------------------------------------------ commit log

    @property
    def _log_dir(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> list[dict]:
        """All commit records, oldest first (one small row per write).

        Read from storage once per ``Warehouse`` object (a single writer is
        assumed) and then kept in step with its own commits.
        """
        if self._cached_log is None:
            self._cached_log = self._read_log()
        return list(self._cached_log)

    def _read_log(self) -> list[dict]:
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self._log_dir).collect()
        except Exception as exc:  # no log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r.asDict() for r in rows), key=lambda r: r["seq"])

    def _record(self, table: str, action: str, write_id: str, step: str, rows: int) -> None:
        self._record_all([(table, action, write_id, step, rows)])

    def _record_all(self, changes: list[tuple[str, str, str, str, int]]) -> None:
        """Commit changes of several tables as one file, so that all of them count or none."""
        seq, now = len(self.log()) + 1, datetime.now(timezone.utc).isoformat()
        recs = [(seq + i, *change, now) for i, change in enumerate(changes)]
        (
            self.spark.createDataFrame(recs, _LOG_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(self._log_dir)
        )
        if self._cached_log is not None:
            self._cached_log.extend(dict(zip(_LOG_SCHEMA.fieldNames(), rec)) for rec in recs)

    def committed_steps(self) -> set[str]:
        return {r["step"] for r in self.log() if r["step"]}

    # ---------------------------------------------------------------- tables

    def _folders(self, name: str) -> list[str]:
        folders: list[str] = []
        for r in self.log():
            if name not in r["table_name"].split(","):
                continue
            if r["action"] in ("reset", "replace"):
                folders = []
            if r["action"] in ("append", "replace") and r["rows"]:
                folders.append(f"{self.root}/{name}/{r['write_id']}")
        return folders

    def table(self, name: str) -> DataFrame:
        spec = self.specs[name]
        folders = self._folders(name)
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*folders)

    def reset(self, names: list[str] | None = None, step: str | None = None) -> None:
        """Drop and recreate tables empty: later reads ignore earlier writes.

        One record covers all tables, so a reset happens as a whole or not at all.
        """
        self._record(",".join(names or self.specs), "reset", "", step or "", 0)

    def register_views(self) -> None:
        """Let SQL statements of the session read the tables by name."""
        for name in self.specs:
            self.table(name).createOrReplaceTempView(name)

    def append(
        self, name: str, df: DataFrame, step: str | None = None, commit: bool = True,
        check_required: bool = True,
    ) -> int:
        """Append rows all-or-nothing; returns the number of rows added.

        ``check_required=False`` skips the NOT NULL check, for tables that
        mirror the source as delivered (merged or streamed states).
        """
        spec = self.specs[name]
        required = spec.required if check_required else ()
        rows = enforce_not_null(conform(df, spec), required, name)
        write_id = f"w-{uuid.uuid4().hex}"
        folder = f"{self.root}/{name}/{write_id}"
        rows.write.mode("errorifexists").parquet(folder)
        added = self.spark.read.parquet(folder).count()
        self.last_folder = folder
        if commit:
            self._record(name, "append", write_id, step or "", added)
        return added

    def replace(
        self, name: str, df: DataFrame, step: str | None = None, check_required: bool = True
    ) -> int:
        """Replace a table's contents (e.g. a merge result that reads the table).

        The new rows are written before the table is reset, so the write may
        read the current contents; readers switch over at the commit record.
        """
        return self.replace_all({name: df}, step, check_required)[name]

    def replace_all(
        self, contents: dict[str, DataFrame], step: str | None = None, check_required: bool = True
    ) -> dict[str, int]:
        """Replace the contents of several tables at one moment; returns their numbers of rows."""
        changes = []
        for name, df in contents.items():
            added = self.append(name, df, commit=False, check_required=check_required)
            changes.append((name, "replace", self.last_folder.rsplit("/", 1)[1], step or "", added))
        self._record_all(changes)
        return {name: added for name, *_, added in changes}

    def append_marker(self, step: str) -> None:
        """Record that a multi-write step finished (no table changes)."""
        self._record("", "marker", "", step, 0)

    def written(self, name: str) -> DataFrame:
        """The rows of the most recent append (read back from its folder)."""
        return self.spark.read.schema(self.specs[name].schema).parquet(self.last_folder)

    def counts(self) -> DataFrame:
        """``(table_name, row_count)`` for every table."""
        data = [(n, sum(r["rows"] for r in self._live(n))) for n in self.specs]
        return self.spark.createDataFrame(data, "table_name string, row_count bigint")

    def _live(self, name: str) -> list[dict]:
        live: list[dict] = []
        for r in self.log():
            if name not in r["table_name"].split(","):
                continue
            if r["action"] in ("reset", "replace"):
                live = []
            if r["action"] in ("append", "replace"):
                live.append(r)
        return live


def spec(name: str) -> TableSpec:
    return BY_NAME[name]
