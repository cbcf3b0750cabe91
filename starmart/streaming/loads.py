"""Continuous loads with Structured Streaming.

Sources are file streams (new Parquet files of raw lines or of the staged
log appear in a folder). Every sink is a ``foreachBatch`` writer into the
``Warehouse`` that records each micro-batch under a step named by the query
and batch id. A batch replayed after a crash finds its step committed and
writes nothing, and the stream's own checkpoint makes a restart resume at the
first unfinished batch. Together this gives exactly-once results without
deleting anything.

Hourly windows with a watermark use Spark's state store. Repeated requests are found in
the fact table itself, so no state grows with the data. No batch reads or rewrites a
whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import from_epoch_millis, to_epoch_millis
from ..operators.guards import anti_join_existing
from ..operators.keys import assign_surrogate_key
from ..plans import star
from ..plans.quality import late_lines
from ..schemas import QUARANTINE_SCHEMA, SOURCE_LINE_FIELDS, STAGING_EVENTS, TableSpec
from ..session import checkpoint_root
from ..sources.files import lines_under_prefix
from ..sources.json_lines import split_json_lines, write_json_lines
from ..warehouse import Warehouse

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LOADED_LINES = TableSpec(
    "loaded_lines",
    T.StructType(list(STAGING_EVENTS.schema.fields) + list(SOURCE_LINE_FIELDS)),
    key=("path", "line_no"),
    required=(),
)
QUARANTINE = TableSpec("quarantine", QUARANTINE_SCHEMA, key=("path", "line_no"), required=())
HOURLY = TableSpec(
    "hourly_plays",
    T.StructType(
        [
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("window_end", T.TimestampNTZType()),
            T.StructField("plays", T.LongType()),
            T.StructField("listeners", T.LongType()),
        ]
    ),
    key=("window_start",),
    required=(),
)
USER_STATES = TableSpec(
    "user_states",
    T.StructType(
        [T.StructField("user_id", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in ("ts", "sessionId", "itemInSession")]
        + [T.StructField(c, T.StringType()) for c in star.USER_COLUMNS[1:]]
    ),
    key=("user_id",),
    required=(),
)
LATE_COUNTS = TableSpec(
    "late_counts",
    T.StructType(
        [T.StructField("path", T.StringType())]
        + [T.StructField(c, T.DateType()) for c in ("file_date", "event_date")]
        + [T.StructField("days_late", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in ("late_lines", "late_plays", "max_delay_ms")]
    ),
    key=("path", "event_date"),
    required=(),
)


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 100, only: str = "*"
) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` whose names match ``only``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", only)
        .parquet(path)
    )


def once_per_batch(wh: Warehouse, query: str, write: Callable[[DataFrame, str], None]):
    """A ``foreachBatch`` function that applies ``write`` at most once per batch id."""

    def run(batch: DataFrame, batch_id: int) -> None:
        step = f"{query}:{batch_id}"
        if step in wh.committed_steps():
            return
        write(batch, step)

    return run


def _drain(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(fn)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def ingest_log_lines(wh: Warehouse, lines: DataFrame, paths: list[str], checkpoint: str) -> None:
    """Load every good line once and quarantine every bad line once.

    Good rows keep ``path`` and ``line_no``; bad lines keep a reason.
    """
    for spec in (LOADED_LINES, QUARANTINE):
        wh.specs.setdefault(spec.name, spec)

    def write(batch: DataFrame, step: str) -> None:
        good, bad = write_json_lines(batch, STAGING_EVENTS, paths, f"{wh.root}/_parsed/{uuid.uuid4().hex}")
        done = wh.committed_steps()
        if f"{step}:good" not in done:
            wh.append("loaded_lines", good, step=f"{step}:good")
        if f"{step}:bad" not in done:
            wh.append("quarantine", bad, step=f"{step}:bad")
        wh.append_marker(step)

    _drain(lines, once_per_batch(wh, "ingest", write), checkpoint)


def songplays_dedup(
    wh: Warehouse, lines: DataFrame, paths: list[str], catalogue: DataFrame, loaded: DataFrame,
    checkpoint: str, prefix: str = "log_data",
) -> None:
    """Append each distinct matched play once, with ids after the loaded ones.

    ``loaded`` holds the plays from before the stream's first start; a play of the same user,
    time and session is skipped. Copies of a request within a batch are removed there. Copies
    from earlier batches, however old, are looked up in the fact table, of which only the
    batch's time span is read.
    """
    good, _ = split_json_lines(lines_under_prefix(lines, prefix), STAGING_EVENTS, paths)
    request = ["user_id", "start_time", "session_id", "song_id", "artist_id"]
    checkpoint_root(wh.spark)

    # The largest ids are looked up once; from then on each batch adds its rows to the last.
    before = loaded.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]
    last_id = wh.table("songplays").agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]

    def write(batch: DataFrame, step: str) -> None:
        nonlocal last_id
        rows = batch.dropDuplicates(request).checkpoint()
        span = (rows, "start_time", "start_time")
        fresh = anti_join_existing(rows, loaded, [(c, c) for c in request[:3]], span)
        streamed = wh.table("songplays").where(F.col("songplay_id") > before)
        fresh = anti_join_existing(fresh, streamed, [(c, c) for c in request], span, nulls_match=True)
        keyed = assign_surrogate_key(fresh, "songplay_id", star.FACT_COLUMNS, start_after=last_id)
        last_id += wh.append("songplays", keyed, step=step)

    _drain(star.matched_fact_rows(good, catalogue), once_per_batch(wh, "songplays", write), checkpoint)


def plays_per_hour(
    wh: Warehouse, lines: DataFrame, paths: list[str], checkpoint: str,
    prefix: str = "log_data/", lateness: str = "7 days",
) -> DataFrame:
    """Hourly play counts by event time; returns every hour seen so far.

    The stream's state counts plays per hour and user. When the watermark closes an hour,
    its users arrive in one batch, which adds the hour's only row to ``hourly_plays``. The
    hours that are still open are read from the state, so they stay open to later files.
    """
    wh.specs.setdefault(HOURLY.name, HOURLY)
    good, _ = split_json_lines(lines_under_prefix(lines, prefix), STAGING_EVENTS, paths)
    # Event time as an instant (watermarks need TIMESTAMP); epoch-aligned
    # hourly windows are UTC hours whatever the session time zone.
    plays = (
        good.where(F.col("page") == star.PLAY_PAGE)
        .withColumn("_event", F.timestamp_millis(to_epoch_millis("ts")))
        .withWatermark("_event", lateness)
    )
    by_user = plays.groupBy(F.window("_event", "1 hour"), "userId").agg(F.count(F.lit(1)).alias("plays"))

    def write(batch: DataFrame, step: str) -> None:
        wh.append(HOURLY.name, _hours(batch), step=step)

    _drain(by_user, once_per_batch(wh, "hourly", write), checkpoint)
    state = wh.spark.read.format("statestore").load(checkpoint)
    still_open = state.select("key.window", "key.userId", F.col("value.count").alias("plays"))
    return wh.table(HOURLY.name).unionByName(_hours(still_open))


def _hours(by_user: DataFrame) -> DataFrame:
    """One row per hour from the plays per hour and user."""
    hours = by_user.groupBy("window").agg(F.sum("plays").alias("plays"), F.count("userId").alias("listeners"))
    return hours.select(
        from_epoch_millis(F.unix_millis("window.start")).alias("window_start"),
        from_epoch_millis(F.unix_millis("window.end")).alias("window_end"),
        "plays", "listeners",
    )


def latest_user_state(wh: Warehouse, staged_log: DataFrame, checkpoint: str) -> DataFrame:
    """Each user at their latest play, kept current as staged log files arrive.

    A batch adds the latest play of its own users to ``user_states``; readers take the
    latest of these, so an older play that arrives late changes nothing. The states are
    kept as delivered: a missing first name is not rejected.
    """
    wh.specs.setdefault(USER_STATES.name, USER_STATES)
    plays = staged_log.where((F.col("page") == star.PLAY_PAGE) & (F.col("userId") != "")).select(
        F.col("userId").cast("string").alias("user_id"), "ts", "sessionId", "itemInSession",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level",
    )

    def write(batch: DataFrame, step: str) -> None:
        wh.append(USER_STATES.name, _latest_states(batch), step=step)

    _drain(plays, once_per_batch(wh, "users", write), checkpoint)
    return _latest_states(wh.table(USER_STATES.name)).select(*star.USER_COLUMNS)


def _latest_states(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*USER_STATES.columns[1:])).alias("_s")
    return states.groupBy("user_id").agg(latest).select("user_id", "_s.*")


def late_plays_report(wh: Warehouse, lines: DataFrame, checkpoint: str) -> DataFrame:
    """Late log lines per file and event date, kept current as files arrive.

    A batch adds the counts of its own late lines to ``late_counts``; readers add these up,
    so a file may arrive in parts and no line is too late to count.
    """
    wh.specs.setdefault(LATE_COUNTS.name, LATE_COUNTS)
    key = LATE_COUNTS.columns[:4]

    def write(batch: DataFrame, step: str) -> None:
        counts = late_lines(batch).groupBy(*key).agg(
            F.count("*").alias("late_lines"),
            F.count_if(F.col("page") == star.PLAY_PAGE).alias("late_plays"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
        wh.append(LATE_COUNTS.name, counts, step=step)

    _drain(lines, once_per_batch(wh, "late", write), checkpoint)
    return wh.table(LATE_COUNTS.name).groupBy(*key).agg(
        *(F.sum(c).alias(c) for c in ("late_lines", "late_plays")), F.max("max_delay_ms").alias("max_delay_ms")
    )
