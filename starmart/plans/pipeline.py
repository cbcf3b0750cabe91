"""The load pipeline: reset, stage raw deliveries, fill the star schema.

A run makes seven writes in a fixed order: ``staging_events``,
``staging_songs``, ``songplays``, ``users``, ``songs``, ``artists`` and
``time``. Each is one all-or-nothing append in the ``Warehouse``, recorded
under a step name that includes the run id, so re-running the same run id
skips the writes that already committed and redoes the one that was cut
short. Runs under a new id append again, as the original load did: only
``songplays`` and ``time`` check what is already there.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, STAGING_TABLES, type_name
from ..sources.json_lines import file_body_lines, load_json_lines, name_paths
from ..sources.files import lines_under_prefix, read_lines
from ..sources.mapping import checked_paths, read_mapping
from ..warehouse import Warehouse
from . import star

STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]
WRITE_ORDER = ["staging_events", "staging_songs"] + STAR_ORDER
EVENT_PREFIX = "log_data"
SONG_PREFIX = "song_data"

_KEY_RE = re.compile(r"""^\$\[['"](.*)['"]\]$|^\$\.([A-Za-z_][A-Za-z0-9_]*)$""")


def mapping_paths(json_paths: DataFrame) -> list[str]:
    """The path mapping as a list ordered by position (a small config table)."""
    rows = json_paths.orderBy("position").collect()
    return [r["path"] for r in rows]


def column_of_path(path: str) -> str:
    m = _KEY_RE.match(path or "")
    if not m:
        return path
    return m.group(1) if m.group(1) is not None else m.group(2)


def schema_listing(spark: SparkSession, event_columns: list[str], song_schema) -> DataFrame:
    """``(table_name, position, column_name, data_type, required)`` of the seven tables."""
    rows = []
    ev_types = {f.name.lower(): f.dataType for f in STAGING_EVENTS.schema.fields}
    for i, c in enumerate(event_columns, start=1):
        dt = ev_types.get(c.lower())
        rows.append(("staging_events", i, c, type_name(dt) if dt is not None else "string", False))
    for i, f in enumerate(song_schema.fields, start=1):
        rows.append(("staging_songs", i, f.name, type_name(f.dataType), False))
    for spec in STAR_TABLES:
        for i, f in enumerate(spec.schema.fields, start=1):
            rows.append((spec.name, i, f.name, type_name(f.dataType), f.name in spec.required))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, required boolean"
    )


def reset_star_schema(wh: Warehouse, event_columns: list[str], song_schema) -> DataFrame:
    """Drop and recreate all seven tables empty, readable by name; return their column listing."""
    wh.reset([s.name for s in STAGING_TABLES + STAR_TABLES])
    wh.register_views()
    return schema_listing(wh.spark, event_columns, song_schema)


def event_rows(lines: DataFrame, paths: list[str], prefix: str = EVENT_PREFIX) -> DataFrame:
    """Typed staging rows of the raw log lines under ``prefix`` (strict)."""
    return load_json_lines(lines_under_prefix(lines, prefix), STAGING_EVENTS, paths)


def song_rows(song_docs: DataFrame) -> DataFrame:
    """Typed staging rows of the raw catalogue files, keys matched by name (strict)."""
    return load_json_lines(file_body_lines(song_docs), STAGING_SONGS, name_paths(STAGING_SONGS))


def _step(run_id: str | None, name: str) -> str | None:
    return f"{run_id}:{name}" if run_id else None


class Halted(RuntimeError):
    """Raised when a run stops at its configured write budget."""


class _Budget:
    def __init__(self, wh: Warehouse, run_id: str | None, halt_after: int | None):
        self.wh, self.run_id, self.halt_after = wh, run_id, halt_after
        self.done = wh.committed_steps() if run_id else set()
        self.made = 0

    def write(self, table: str, build) -> int:
        step = _step(self.run_id, table)
        if step and step in self.done:
            return 0
        if self.halt_after is not None and self.made >= self.halt_after:
            # The write starts but stops before its commit record.
            self.wh.append(table, build(), step=step, commit=False)
            raise Halted(f"stopped after {self.made} writes")
        added = self.wh.append(table, build(), step=step)
        self.made += 1
        return added


def load_staging(
    wh: Warehouse, lines: DataFrame, paths: list[str], song_docs: DataFrame,
    run_id: str | None = None, budget: _Budget | None = None,
) -> DataFrame:
    """Append the raw log lines, then the raw catalogue files, to staging."""
    b = budget or _Budget(wh, run_id, None)
    ev = b.write("staging_events", lambda: event_rows(lines, paths))
    so = b.write("staging_songs", lambda: song_rows(song_docs))
    return wh.spark.createDataFrame(
        [("staging_events", ev), ("staging_songs", so)], "table_name string, rows_added bigint"
    )


def load_star(
    wh: Warehouse, run_id: str | None = None, budget: _Budget | None = None,
    stop_on_violation: bool = False,
) -> DataFrame:
    """Append the five star tables from staging, in order, each against its target.

    Returns rows added per table. With ``stop_on_violation`` a NOT NULL
    violation ends the load after the appends already made (the failing and
    later tables add 0 rows); otherwise it is raised.
    """
    b = budget or _Budget(wh, run_id, None)

    def events() -> DataFrame:
        return wh.table("staging_events")

    def songs() -> DataFrame:
        return wh.table("staging_songs")

    builds = {
        "songplays": lambda: star.build_songplays(events(), songs(), wh.table("songplays")),
        "users": lambda: star.build_users(events()),
        "songs": lambda: star.build_songs(songs()),
        "artists": lambda: star.build_artists(songs()),
        "time": lambda: star.build_time(events(), wh.table("time")),
    }
    added = {t: 0 for t in STAR_ORDER}
    for table in STAR_ORDER:
        try:
            added[table] = b.write(table, builds[table])
        except Exception as exc:
            # A NOT NULL violation fails this append; earlier appends stay and
            # later ones are skipped, as with statements committed one by one.
            if "NOT NULL violated" not in str(exc) or not stop_on_violation:
                raise
            break
    return wh.spark.createDataFrame(
        [(t, added[t]) for t in STAR_ORDER], "table_name string, rows_added bigint"
    )


def run_etl(
    wh: Warehouse,
    lines: DataFrame,
    paths: list[str],
    song_docs: DataFrame,
    run_id: str | None = None,
    reset: bool = True,
    halt_after: int | None = None,
) -> None:
    """Reset (optional), load staging, then fill the star schema.

    With a ``run_id`` the run is restartable: calling again with the same id
    skips committed writes. ``halt_after`` stops the run after that many
    writes, leaving the next write uncommitted, to rehearse recovery.
    """
    b = _Budget(wh, run_id, halt_after)
    reset_step = _step(run_id, "reset")
    if reset and not (reset_step and reset_step in b.done):
        wh.reset([t for t in WRITE_ORDER], step=reset_step)
    load_staging(wh, lines, paths, song_docs, budget=b)
    load_star(wh, budget=b)
    wh.register_views()


def run_etl_from_files(wh: Warehouse, base: str, mapping_file: str, run_id: str | None = None) -> None:
    """``run_etl`` on the raw files under ``base``, found by their key prefixes.

    Log files start with ``log_data`` and catalogue files with ``song_data``, at any depth.
    """
    paths = checked_paths(read_mapping(wh.spark, mapping_file))
    songs = read_lines(wh.spark, base, SONG_PREFIX).withColumnRenamed("line", "body")
    run_etl(wh, read_lines(wh.spark, base, EVENT_PREFIX), paths, songs, run_id=run_id)
