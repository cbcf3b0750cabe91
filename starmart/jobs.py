"""Runnable jobs: each takes a session and the folder of input tables.

Every job reads the delivered Parquet tables from ``data_dir`` and returns a
DataFrame; nothing is collected. Jobs that write (loads, pipelines, exports)
write below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .catalog import create_tables, describe_tables, publish_tables
from .functions.calendar import calendar_columns
from .plans import (
    communities, exports, merges, pipeline, playlists, quality, recommendations, repairs, reports, retention, segments, sketches, star, totals,
    upgrades, versions,
)
from .schemas import STAGING_EVENTS
from .session import fresh_work_dir, use_utc
from .sources import files, mapping
from .streaming import loads as streams
from .sources.json_lines import write_json_lines
from .sources.tables import read_table, stage_events, stage_songs
from .warehouse import Warehouse


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_events(read_table(spark, data_dir, "play_log"))


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_songs(read_table(spark, data_dir, "song_catalog"))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ------------------------------------------------------------------ star builds


def entry_matched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which catalogue songs did known users play, and when (no target, no key)."""
    use_utc(spark)
    return star.matched_fact_rows(_events(spark, data_dir), _songs(spark, data_dir))


def _appended(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to a star table, which fails on a NULL in a required column; return what was written."""
    wh = _warehouse(spark)
    wh.append(table, rows)
    return wh.written(table)


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _appended(spark, "songplays", star.build_songplays(
        _events(spark, data_dir), _songs(spark, data_dir), _t(spark, data_dir, "loaded_plays")
    ))


def assign_songplay_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_songplays(spark, data_dir)


def new_plays_not_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    from .operators.guards import anti_join_existing

    p = star.user_text(star.known_user_plays(_events(spark, data_dir))).select(
        "user_id", F.col("ts").alias("start_time"), "session_id", "song", "artist"
    )
    return anti_join_existing(
        p,
        _t(spark, data_dir, "loaded_plays"),
        [("user_id", "user_id"), ("start_time", "start_time"), ("session_id", "session_id")],
        time_range=(p, "start_time", "start_time"),
    )


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _appended(spark, "users", star.build_users(_events(spark, data_dir)))


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, "songs", star.build_songs(_songs(spark, data_dir)))


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appended(spark, "artists", star.build_artists(_songs(spark, data_dir)))


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    rows = star.build_time(_events(spark, data_dir), _t(spark, data_dir, "loaded_time_keys"))
    return _appended(spark, "time", rows)


def new_time_keys_not_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    from .operators.guards import not_in_existing

    cand = _events(spark, data_dir).select(F.col("ts").alias("start_time")).distinct()
    return not_in_existing(cand, _t(spark, data_dir, "loaded_time_keys"), "start_time", "start_time")


def build_user_states(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return star.build_user_states(_events(spark, data_dir), _t(spark, data_dir, "loaded_users"))


def build_users_by_max_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return star.build_users_by_max_ts(_events(spark, data_dir))


def search_songplays(spark: SparkSession, data_dir: str, user_id: str = "7") -> DataFrame:
    return star.search_songplays(
        _t(spark, data_dir, "loaded_plays"),
        _t(spark, data_dir, "song_catalog"),
        _t(spark, data_dir, "loaded_users"),
        user_id,
    )


def search_star_by_sql(spark: SparkSession, data_dir: str, text: str = star.WEEKEND_SEARCH) -> DataFrame:
    """Run SQL text over the loaded star tables ``songplays, users, songs, artists, time``."""
    use_utc(spark)
    songs = _t(spark, data_dir, "song_catalog")
    return star.search_by_sql({
        "songplays": _t(spark, data_dir, "loaded_plays"),
        "users": _t(spark, data_dir, "loaded_users"),
        "songs": star.build_songs(songs),
        "artists": star.build_artists(songs),
        "time": _t(spark, data_dir, "loaded_time_keys").select(*calendar_columns("start_time")),
    }, text)


# --------------------------------------------------------------------- reports

def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "loaded_plays")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return _t(spark, data_dir, "play_log")


def plays_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_per_hour_of_day(_fact(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_songs(_fact(spark, data_dir), _t(spark, data_dir, "song_catalog"))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_artists(_fact(spark, data_dir), _t(spark, data_dir, "song_catalog"))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_active_users(_fact(spark, data_dir))


def weekly_plays_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_plays_iso(_fact(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_location(_fact(spark, data_dir))


def user_agent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_agent_usage(_fact(spark, data_dir))


def free_vs_paid_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.free_vs_paid_listening(_fact(spark, data_dir))


def page_counts_by_auth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_counts_by_auth(_log(spark, data_dir))


def error_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_rate_by_day(_log(spark, data_dir))


def new_listeners_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_listeners_per_day(_log(spark, data_dir))


def listening_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.listening_time_per_user(_log(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_listens(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.session_summary(_log(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_activity(_log(spark, data_dir))


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.level_changes(_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_level_history(_log(spark, data_dir))


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sessionize_by_inactivity(_log(spark, data_dir))


def rank_events_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_events_by_recency(_log(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.song_transitions(_log(spark, data_dir))


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.listening_cube(_fact(spark, data_dir))


# ---------------------------------------------------------------- quality checks


def catalogue_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalogue_duration_drift(_log(spark, data_dir), _t(spark, data_dir, "song_catalog"))


def reconcile_log_with_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reconcile_log_with_facts(
        _log(spark, data_dir), _t(spark, data_dir, "song_catalog"), _t(spark, data_dir, "loaded_plays")
    )


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_duplicate_keys(
        _t(spark, data_dir, "song_catalog"), _t(spark, data_dir, "loaded_plays"),
        _t(spark, data_dir, "loaded_users"), _t(spark, data_dir, "loaded_time_keys"),
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_facts(
        _t(spark, data_dir, "loaded_plays"), _t(spark, data_dir, "loaded_users"),
        _t(spark, data_dir, "song_catalog"), _t(spark, data_dir, "loaded_time_keys"),
    )


def artist_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.artist_attribute_conflicts(_t(spark, data_dir, "song_catalog"))


def match_plays_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_plays_to_catalog(_log(spark, data_dir), _t(spark, data_dir, "song_catalog"))


def near_miss_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.near_miss_matches(_log(spark, data_dir), _t(spark, data_dir, "song_catalog"))


def catalog_match_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_match_rate_by_day(_log(spark, data_dir), _t(spark, data_dir, "song_catalog"))


def latest_ts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_ts_per_user(_log(spark, data_dir))


def dedupe_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_play_log(_t(spark, data_dir, "play_log"))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return quality.late_log_lines(_t(spark, data_dir, "log_lines"))


def audit_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.audit_log_keys(_t(spark, data_dir, "log_lines"), _event_columns(spark, data_dir))


# --------------------------------------------------------------- sources, loads


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "log_lines")


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_work_dir(spark, "warehouse"))


def scan_prefix(spark: SparkSession, data_dir: str, prefix: str = "log_data") -> DataFrame:
    return files.lines_under_prefix(_lines(spark, data_dir), prefix).select("path", "line_no", "line")


def list_source_files(spark: SparkSession, data_dir: str, prefix: str = "log_data") -> DataFrame:
    return files.object_sizes(_lines(spark, data_dir), prefix)


def read_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.object_texts(_lines(spark, data_dir))


def validate_path_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.validate_mapping(_t(spark, data_dir, "json_paths"))


def _paths(spark: SparkSession, data_dir: str) -> list[str]:
    return mapping.checked_paths(_t(spark, data_dir, "json_paths"))


def stage_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed activity log to staging_events; return what was written."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("staging_events", _events(spark, data_dir))
    return wh.written("staging_events")


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict bulk load of the log lines under 'log_data' into staging_events."""
    use_utc(spark)
    paths = _paths(spark, data_dir)
    wh = _warehouse(spark)
    wh.append("staging_events", pipeline.event_rows(_lines(spark, data_dir), paths))
    return wh.written("staging_events")


def load_event_files_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every good log line; set bad lines aside in a quarantine table."""
    use_utc(spark)
    paths = _paths(spark, data_dir)
    wh = _warehouse(spark)
    loaded, bad = write_json_lines(_lines(spark, data_dir), STAGING_EVENTS, paths, f"{wh.root}/_parsed")
    bad.write.parquet(f"{wh.root}/_quarantine")
    wh.append("staging_events", loaded.drop("path", "line_no"))
    return loaded


def load_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict load of the raw catalogue files into staging_songs, keys by name."""
    wh = _warehouse(spark)
    wh.append("staging_songs", pipeline.song_rows(_t(spark, data_dir, "song_docs")))
    return wh.written("staging_songs")


# ------------------------------------------------------------------- pipelines


def _event_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return [pipeline.column_of_path(p) for p in pipeline.mapping_paths(_t(spark, data_dir, "json_paths"))]


def reset_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the seven tables, also in the session catalog, all empty."""
    wh = _warehouse(spark)
    create_tables(spark, {name: spec.schema for name, spec in wh.specs.items()}, f"{wh.root}/_catalog")
    return pipeline.reset_star_schema(
        wh, _event_columns(spark, data_dir), _t(spark, data_dir, "song_catalog").schema
    )


def publish_star_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Publish the staged and loaded tables by name for all sessions; return what a new session finds.

    ``folder`` is where the tables' rows are kept for good; without one, a new folder of the session.
    """
    use_utc(spark)
    songs = _songs(spark, data_dir)
    tables = {
        "staging_events": _events(spark, data_dir).select(*_event_columns(spark, data_dir)),
        "staging_songs": songs,
        "songplays": _fact(spark, data_dir),
        "users": _t(spark, data_dir, "loaded_users"),
        "songs": star.build_songs(songs),
        "artists": star.build_artists(songs),
        "time": _t(spark, data_dir, "loaded_time_keys").select(*calendar_columns("start_time")),
    }
    publish_tables(spark, tables, folder or fresh_work_dir(spark, "published"))
    return describe_tables(spark, list(tables))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    return pipeline.load_staging(
        wh, _lines(spark, data_dir), _paths(spark, data_dir), _t(spark, data_dir, "song_docs")
    )


def load_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the star tables from staging on top of the earlier load's state."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("staging_events", _events(spark, data_dir))
    wh.append("staging_songs", _songs(spark, data_dir))
    wh.append("songplays", _t(spark, data_dir, "loaded_plays"))
    wh.append("users", _t(spark, data_dir, "loaded_users"))
    wh.append("time", _t(spark, data_dir, "loaded_time_keys").select(*calendar_columns("start_time")))
    return pipeline.load_star(wh, stop_on_violation=True)


def _run(spark: SparkSession, data_dir: str, wh: Warehouse, **kw) -> None:
    pipeline.run_etl(
        wh, _lines(spark, data_dir), _paths(spark, data_dir), _t(spark, data_dir, "song_docs"), **kw
    )


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    _run(spark, data_dir, wh, run_id="run-1")
    return wh.table("songplays")


def rerun_etl_appending(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    _run(spark, data_dir, wh, run_id="run-1")
    _run(spark, data_dir, wh, run_id="run-2", reset=False)
    return wh.counts()


def resume_etl_after_failure(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop a run after ``stop_after`` writes (the next one cut short), then restart it."""
    use_utc(spark)
    wh = _warehouse(spark)
    try:
        _run(spark, data_dir, wh, run_id="run-1", halt_after=stop_after)
    except pipeline.Halted:
        pass
    _run(spark, data_dir, wh, run_id="run-1")
    return wh.counts()


def append_new_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a new delivery and append only the fact rows not yet loaded."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("staging_songs", _songs(spark, data_dir))
    wh.append("songplays", _t(spark, data_dir, "loaded_plays"))
    paths = _paths(spark, data_dir)
    wh.append("staging_events", pipeline.event_rows(_lines(spark, data_dir), paths))
    new_events = wh.written("staging_events")
    wh.append("staging_songs", pipeline.song_rows(_t(spark, data_dir, "song_docs")))
    rows = star.build_songplays(new_events, wh.table("staging_songs"), wh.table("songplays"))
    wh.append("songplays", rows)
    return wh.written("songplays")


def export_songplays_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    out = fresh_work_dir(spark, "songplays-by-month")
    return exports.export_by_month(_fact(spark, data_dir), out)


# ------------------------------------------------ merges, sketches, prediction


def upsert_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each user's latest play state into the users table, in place."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("users", _t(spark, data_dir, "loaded_users"))
    merged = merges.merge_users_latest(star.build_users(_events(spark, data_dir)), wh.table("users"))
    # The merge keeps each user's latest state as delivered, missing names included.
    wh.replace("users", merged, check_required=False)
    return wh.table("users")


def upsert_songs_from_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newly delivered catalogue files into the songs table, in place."""
    wh = _warehouse(spark)
    wh.append("songs", star.build_songs(_songs(spark, data_dir)))
    incoming = pipeline.song_rows(_t(spark, data_dir, "song_docs"))
    wh.replace("songs", merges.merge_songs(wh.table("songs"), incoming))
    return wh.table("songs")


def merge_song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge timed catalogue deliveries into the songs table; return each song's versions over time."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("songs", star.build_songs(_songs(spark, data_dir)))
    return merges.merge_song_deliveries(wh, _t(spark, data_dir, "song_deliveries"))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_listeners(_log(spark, data_dir))


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_play_length_quantiles(_log(spark, data_dir))


def approx_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_songs(_log(spark, data_dir))


def predict_paid_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrades.predict_paid_upgrade(_log(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five segments of listeners with similar habits."""
    return segments.listener_segments(_log(spark, data_dir))


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalogue songs for each listener that they have not played yet."""
    return recommendations.recommend_songs(_t(spark, data_dir, "loaded_plays"), _t(spark, data_dir, "song_catalog"))


def repair_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fact table by one with every play once, also those whose song was delivered late."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("songplays", _fact(spark, data_dir))
    records = _songs(spark, data_dir).unionByName(pipeline.song_rows(_t(spark, data_dir, "song_docs")))
    wh.replace("songplays", repairs.repaired_songplays(wh.table("songplays"), _log(spark, data_dir), records))
    return wh.table("songplays")


def refresh_daily_song_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new plays and update the stored daily totals of the songs that they touch."""
    use_utc(spark)
    wh = _warehouse(spark)
    wh.append("songplays", _fact(spark, data_dir))
    totals.store_totals(wh)
    new = star.build_songplays(_events(spark, data_dir), _songs(spark, data_dir), wh.table("songplays"))
    return totals.load_and_refresh(wh, new)


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of songs that at least 1% of all sessions have in common."""
    return playlists.songs_played_together(_fact(spark, data_dir))


def rank_songs_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much listening flows to each song from others."""
    return playlists.rank_songs_by_flow(_log(spark, data_dir))


def artist_coplay_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of artists that share listening sessions."""
    return communities.artist_coplay_components(_fact(spark, data_dir))


def plays_with_song_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with the catalogue version of its song that was valid when it was played."""
    return versions.plays_with_song_version(_log(spark, data_dir), _t(spark, data_dir, "song_deliveries"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far users get from an advert to a paid plan within a week."""
    return retention.upgrade_funnel(_log(spark, data_dir))


def listeners_last_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who listened in the 28 days up to each day."""
    return retention.active_listeners(_fact(spark, data_dir), days=28)


def returning_listeners_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each month's listeners, and answer from the stored sketches alone."""
    folder = fresh_work_dir(spark, "monthly-listeners")
    retention.monthly_listeners(_log(spark, data_dir)).write.parquet(folder)
    return retention.returning_listeners(spark.read.parquet(folder))


# ------------------------------------------------------------------- streaming


def _table_stream(
    spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int = 100
) -> DataFrame:
    """One delivered table, a single file or a folder of part files, read as a stream."""
    folder = f"{data_dir}/{name}.parquet"
    if files.is_folder(spark, folder):
        return streams.file_stream(spark, folder, schema, files_per_batch)
    return streams.file_stream(spark, data_dir, schema, files_per_batch, only=f"{name}.parquet")


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, "log_lines", streams.LINE_SCHEMA)


def stream_ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    streams.ingest_log_lines(wh, _line_stream(spark, data_dir), _paths(spark, data_dir), f"{wh.root}/_stream_ckpt")
    return wh.table("loaded_lines")


def stream_songplays_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    loaded = _t(spark, data_dir, "loaded_plays")
    wh.append("songplays", loaded)
    streams.songplays_dedup(
        wh, _line_stream(spark, data_dir), _paths(spark, data_dir), _songs(spark, data_dir), loaded,
        f"{wh.root}/_stream_ckpt",
    )
    top = loaded.select(F.max("songplay_id")).scalar()
    return wh.table("songplays").where(F.col("songplay_id") > top)


def stream_plays_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    return streams.plays_per_hour(
        wh, _line_stream(spark, data_dir), _paths(spark, data_dir), f"{wh.root}/_stream_ckpt"
    )


def stream_latest_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    wh = _warehouse(spark)
    schema = _t(spark, data_dir, "play_log").schema
    log = _table_stream(spark, data_dir, "play_log", schema)
    return streams.latest_user_state(wh, log, f"{wh.root}/_stream_ckpt")


def stream_late_plays_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which log files carry lines of earlier days, and how late these are."""
    use_utc(spark)
    wh = _warehouse(spark)
    return streams.late_plays_report(wh, _line_stream(spark, data_dir), f"{wh.root}/_stream_ckpt")
