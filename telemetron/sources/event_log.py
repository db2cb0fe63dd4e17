"""Rolling Spark event logs: one listener event per JSON line.

A log is one directory ``eventlog_v2_<appId>`` holding files ``events_<n>_<appId>[.zstd]``;
its order is the roll index ``n`` (numeric) then the line number.  The raw input is one
row per line (``path, line_no, line``), as ``spark.read.text`` with the file name gives it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetron.operators.joins import join_checked

LOG_DIR_PREFIX = "eventlog_v2_"
#: Per-file tables (a path of ~100 bytes per row) are broadcast up to this many files.
FILE_TABLE_MAX_ROWS = 200_000
EVENT_COLUMNS = ("log_id", "seq", "event_type", "payload")
REJECT_COLUMNS = ("log_id", "seq", "path", "line_no", "line")


def log_id_of(path: Column) -> Column:
    """The log directory of a file path, without the ``eventlog_v2_`` prefix."""
    directory = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    return F.regexp_replace(directory, "^" + LOG_DIR_PREFIX, "")


def roll_index_of(path: Column) -> Column:
    """The roll index ``n`` of ``.../events_<n>_<appId>...``; null when the name has none."""
    index = F.regexp_extract(path, r"(?:^|/)events_([0-9]+)_[^/]*$", 1)
    return F.when(index != "", index.cast("long"))


def with_log_positions(lines: DataFrame) -> DataFrame:
    """Add ``log_id`` and ``seq``, the 1-based position of the line in its log order.

    Each file contributes ``max(line_no) + 1`` positions; a small per-file table gives the
    offset of each file within its log, so the lines themselves are never sorted.
    """
    files = (lines.groupBy("path").agg((F.max("line_no") + 1).alias("_lines"))
             .withColumns({"log_id": log_id_of(F.col("path")), "_roll": roll_index_of(F.col("path"))}))
    order = Window.partitionBy("log_id").orderBy("_roll", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", "log_id", F.coalesce(F.sum("_lines").over(order), F.lit(0)).alias("_offset"))
    # One row per file: broadcast when the file count is within bounds, so the lines are
    # never shuffled to meet their offsets.
    positioned = join_checked(lines, offsets, ["path"], "inner", max_rows=FILE_TABLE_MAX_ROWS)
    return positioned.withColumn("seq", F.col("_offset") + F.col("line_no") + 1).drop("_offset")


def event_type_of(variant: Column) -> Column:
    """The ``Event`` member when the value is an object whose ``Event`` is a JSON string."""
    return F.when(F.schema_of_variant(F.variant_get(variant, "$.Event", "variant")) == "STRING",
                  F.variant_get(variant, "$.Event", "string"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Positioned lines plus ``v`` (the parsed JSON, null if unreadable) and ``event_type``."""
    positioned = with_log_positions(lines)
    parsed = positioned.withColumn("v", F.try_parse_json(F.col("line")))
    return parsed.withColumn("event_type", event_type_of(F.col("v")))


def parsed_events(lines: DataFrame, persist: bool = False) -> DataFrame:
    """Readable listener events: ``log_id, seq, event_type, payload`` and the parsed ``v``.

    ``persist`` keeps the parsed events (spilling to disk) for jobs that read them in
    several branches -- application context, routing, documents -- so each line is
    parsed once.
    """
    parsed = parse_lines(lines)
    events = parsed.where(F.col("event_type").isNotNull()).select(
        "log_id", "seq", "event_type", F.col("line").alias("payload"), "v")
    return events.persist(StorageLevel.MEMORY_AND_DISK) if persist else events


def read_event_log(lines: DataFrame) -> DataFrame:
    """One row per readable listener event: ``log_id, seq, event_type, payload``.

    The payload is the line itself (the event's JSON).  Lines that are not a JSON object
    with a string ``Event`` -- such as the cut-off last line of a running application --
    yield no row; :func:`event_log_rejects` keeps them.
    """
    return parsed_events(lines).select(*EVENT_COLUMNS)


def event_log_rejects(lines: DataFrame) -> DataFrame:
    """Every line that is not a readable listener event, with where it came from."""
    parsed = parse_lines(lines)
    return parsed.where(F.col("event_type").isNull()).select(*REJECT_COLUMNS)


def read_event_log_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Raw ``path, line_no, line`` rows from event-log files on disk.

    Text files carry no row index, so line numbers come from each file being read whole;
    rolled event-log files are bounded in size, which keeps one file per value safe.  With
    ``streaming`` the files are picked up as they appear (only finished rolled files
    should be placed where the stream looks).
    """
    reader = spark.readStream if streaming else spark.read
    files = (reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "events_*")
             .text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("_file"), "value"))
    split = files.select("_file", F.split(F.col("value"), "\n").alias("_lines"))
    exploded = split.select("_file", F.size("_lines").alias("_n"),
                            F.posexplode("_lines").alias("line_no", "line"))
    relative = F.regexp_extract(F.col("_file"), r"([^/]*/[^/]*)$", 1)
    # The newline closing the last line leaves one empty trailing element.
    return (exploded.where(~((F.col("line") == "") & (F.col("line_no") == F.col("_n") - 1)))
            .select(relative.alias("path"), F.col("line_no").cast("long"), "line"))
