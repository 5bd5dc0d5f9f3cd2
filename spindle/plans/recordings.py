"""Archive jobs: EDF catalogue and validation, montage normalisation, frame CSV
conversion and scanning, recording timelines, replays and backfill scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.config import DEFAULT, DEFAULT_ALERT_THRESHOLD, ScoringConfig, channel_column
from spindle.operators import live_archive
from spindle.operators import recordings as Rec
from spindle.operators import results as Res
from spindle.operators.scoring import score_windows
from spindle.operators.windows import sliding_windows
from spindle.plans.results import montage_names
from spindle.session import scratch_path, tasks_for
from spindle.sinks.csv_files import write_recording_texts
from spindle.sinks.files import job_output
from spindle.sources import edf, frames, messages, tables


def edf_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return edf.edf_catalogue(tables.edf_files(spark, folder))


def channel_labelling(spark: SparkSession, folder: str) -> DataFrame:
    return Rec.label_channels(edf_catalogue(spark, folder))


def _checked(spark: SparkSession, folder: str, keep_content: bool) -> DataFrame:
    headers = edf.edf_headers(tables.edf_files(spark, folder), keep_content=keep_content)
    return Rec.validate(headers, tables.tape_registry(spark, folder))


def recording_validation(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Check every EDF recording; rejected ones and their reasons go to a report."""
    out = _checked(spark, folder, False).select(
        "recording_id", "subject_id", F.col("n_signals").cast("int").alias("n_signals"),
        "tape_type", "is_valid", "reason")
    path = report or job_output(spark, "rejected_recordings", folder)
    out.where(~F.col("is_valid")).write.mode("overwrite").parquet(path)
    return out


def edf_samples(spark: SparkSession, folder: str) -> DataFrame:
    headers = edf.edf_headers(tables.edf_files(spark, folder), keep_content=True)
    return edf.decode_signals(edf.all_signals(headers)).select(
        "recording_id", "subject_id", "position", "label", "sample_idx", "offset_s", "voltage")


def montage_normalise(spark: SparkSession, folder: str, valid_only: bool = False) -> DataFrame:
    checked = _checked(spark, folder, True)
    if valid_only:
        checked = checked.where(F.col("is_valid"))
    return Rec.normalised_samples(checked, montage_names(spark, folder)).drop("start_us")


def frame_assembly(spark: SparkSession, folder: str) -> DataFrame:
    names = montage_names(spark, folder)
    return Rec.assemble_frames(montage_normalise(spark, folder), "offset_s", names)


def _converted(spark: SparkSession, folder: str) -> DataFrame:
    """Wide frames of valid recordings, cut to the kept signals' common length."""
    names = montage_names(spark, folder)
    checked = _checked(spark, folder, True).where(F.col("is_valid"))
    samples = Rec.normalised_samples(checked, names)
    common = (checked.select("recording_id", F.array_min("spr").alias("_spr"), "complete",
                             "record_seconds")
              .select("recording_id", (F.col("complete") * F.col("_spr")).alias("_common"),
                      (F.col("_spr") / F.col("record_seconds")).alias("_rate")))
    wide = Rec.assemble_frames(samples, "sample_idx", names)
    wide = wide.join(common, "recording_id").where(F.col("sample_idx") < F.col("_common"))
    return wide.select("recording_id", "subject_id", F.col("sample_idx").alias("frame_no"),
                       (F.col("sample_idx") / F.col("_rate")).alias("offset_s"),
                       *[channel_column(n) for n in names])


def frame_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Frame CSV lines of every converted recording, written one file per recording."""
    lines = Rec.frame_text_lines(_converted(spark, folder), montage_names(spark, folder))
    write_recording_texts(spark, lines, job_output(spark, "frame_csv", folder) + "/frames")
    return lines.select("recording_id", "line", "text")


def edf_csv_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every valid EDF recording to 23-channel frames and one CSV per
    recording; rejected recordings are reported with their reasons."""
    names = montage_names(spark, folder)
    recording_validation(spark, folder)
    conv = _converted(spark, folder)
    write_recording_texts(spark, Rec.frame_text_lines(conv, names), job_output(spark, "frame_csv", folder) + "/frames")
    return conv.select("recording_id", "offset_s", *[channel_column(n) for n in names])


def frame_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    cols = [channel_column(n) for n in montage_names(spark, folder)]
    return frames.frame_scan(tables.frame_files(spark, folder), cols)


def frames_to_samples(spark: SparkSession, folder: str) -> DataFrame:
    return Rec.frames_long(frame_csv_scan(spark, folder), montage_names(spark, folder))


def recording_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return Rec.recording_timeline(tables.frame_files(spark, folder), tables.tape_registry(spark, folder))


def signal_replay(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Replay frame files as keyed messages stamped with instrument time; the records
    are written to a Parquet message folder (key, value, timestamp) without pacing."""
    names = montage_names(spark, folder)
    starts = recording_timeline(spark, folder).select("recording_id", "start_time")
    msgs = Rec.replay_messages(frames.frame_lines(tables.frame_files(spark, folder)), starts, names)
    path = sink or job_output(spark, "replay_messages", folder)
    (msgs.select("recording_id", "offset_s", "channel", F.col("key").cast("binary").alias("key"),
                 F.col("value").cast("binary").alias("value"), F.col("instr_time").alias("timestamp"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select(
        "recording_id", "offset_s", "channel", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def _edf_tasks(spark: SparkSession, folder: str) -> int:
    """How many tasks share the samples of all EDF files, which take two bytes each there."""
    size = tables.edf_files(spark, folder).agg(F.sum("length")).first()[0] or 0
    return tasks_for(spark, size // 2)


def _edf_valid_samples(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    """Normalised samples of valid recordings with instrument time from the header. With ``tasks``, the
    files are dealt out to so many tasks before they are decoded."""
    checked = _checked(spark, folder, True).where(F.col("is_valid"))
    if tasks:
        checked = checked.repartition(tasks, "recording_id")
    samples = Rec.normalised_samples(checked, montage_names(spark, folder))
    return samples.withColumn("instr_time", Rec.at_offset(F.timestamp_micros("start_us"), F.col("offset_s")))


def edf_replay_messages(spark: SparkSession, folder: str, sink: str | None = None) -> DataFrame:
    """Replay valid EDF recordings straight into keyed messages (Parquet with key,
    value and timestamp), stamped with the header start time."""
    from spindle.functions import text

    s = _edf_valid_samples(spark, folder)
    msgs = s.select("recording_id", "sample_idx", "channel",
                    text.message_key(F.col("subject_id"), F.col("channel")).alias("key"),
                    text.message_value(F.col("instr_time"), F.col("voltage")).alias("value"),
                    "instr_time")
    path = sink or job_output(spark, "edf_replay_messages", folder)
    (msgs.select("recording_id", "sample_idx", "channel", F.col("key").cast("binary").alias("key"),
                 F.col("value").cast("binary").alias("value"), F.col("instr_time").alias("timestamp"))
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select(
        "recording_id", "sample_idx", "channel", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))


def _append_results(spark: SparkSession, scored: DataFrame, folder: str, job: str) -> DataFrame:
    """Stage one run's results, append them to the time-partitioned result table and
    return the staged rows."""
    staging = job_output(spark, f"{job}_run", folder)
    scored.write.mode("overwrite").parquet(staging)
    rows = spark.read.parquet(staging)
    Res.with_instr_date(rows).write.mode("append").partitionBy("instr_date").parquet(
        job_output(spark, "result_table", folder))
    return rows


def _recording_scores(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Scores of archived EDF recordings over instrument time."""
    tasks = _edf_tasks(spark, folder)
    samples = _edf_valid_samples(spark, folder, tasks).select(
        "subject_id", "channel", "instr_time", F.col("voltage").cast("float").alias("voltage"),
        "recording_id", "sample_idx")
    windows = sliding_windows(samples, "instr_time", cfg, tie_cols=("recording_id", "sample_idx"),
                              dedup_cols=None, tasks=tasks)
    return score_windows(windows, cfg)


def recording_backfill_scores(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Score archived EDF recordings over instrument time and append to the results."""
    recording_validation(spark, folder)
    return _append_results(spark, _recording_scores(spark, folder, cfg), folder, "recording_backfill")


def recording_alerts(spark: SparkSession, folder: str,
                     threshold: float = DEFAULT_ALERT_THRESHOLD) -> DataFrame:
    """Windows of archived EDF recordings at or over the threshold; the result table stays as it is."""
    return Res.threshold_alerts(_recording_scores(spark, folder), threshold)


def frame_backfill_scores(spark: SparkSession, folder: str, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Score archived frame recordings over instrument time and append to the results."""
    starts = recording_timeline(spark, folder).where(F.col("start_time").isNotNull()).select(
        "recording_id", F.col("start_time").alias("_start"))
    long = frames_to_samples(spark, folder).where(F.col("voltage").isNotNull()).join(starts, "recording_id")
    samples = long.select("subject_id", "channel",
                          Rec.at_offset(F.col("_start"), F.col("offset_s")).alias("instr_time"),
                          F.col("voltage").cast("float").alias("voltage"), "recording_id")
    windows = sliding_windows(samples, "instr_time", cfg, tie_cols=("recording_id",), dedup_cols=None)
    return _append_results(spark, score_windows(windows, cfg), folder, "frame_backfill")


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the registry with the archived EDF files."""
    reg = Rec.registry_by_recording(tables.tape_registry(spark, folder))
    files = tables.edf_files(spark, folder)
    heads = edf.edf_headers(files).select("recording_id", "path", "n_signals")
    # Registry rows whose edf_path names an archived file.
    found = (reg.select("recording_id", F.explode("edf_paths").alias("path"))
             .join(files.select("path"), "path", "left_semi")
             .select("recording_id").distinct().withColumn("has_file", F.lit(True)))
    df = (reg.join(found, "recording_id", "left")
          .join(heads.select("recording_id", "n_signals"), "recording_id", "full"))
    registered = F.col("edf_paths").isNotNull()
    status = (F.when(~registered, "unregistered")
              .when(F.col("conflict"), "conflict")
              .when(~F.coalesce(F.col("has_file"), F.lit(False)), "no_file")
              .when(~F.coalesce(F.col("tape_type").isin(*Rec.TAPE_TYPES), F.lit(False)), "unknown_type")
              .when(~Rec._layout_ok(F.col("tape_type"), F.col("n_signals")), "mismatch")
              .otherwise("ok"))
    return df.select("recording_id", F.when(~F.col("conflict"), F.col("tape_type")).alias("tape_type"),
                     F.col("n_signals").cast("int").alias("n_signals"),
                     registered.alias("registered"), status.alias("status"))


def archive_inventory(spark: SparkSession, folder: str, rate_hz: int = 256) -> DataFrame:
    """Per subject: EDF and frame recordings and seconds, and registered recordings."""
    heads = edf.edf_headers(tables.edf_files(spark, folder))
    e = heads.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("edf_recordings"),
        F.sum(F.when(F.col("n_signals") > 0, F.col("complete") * F.col("record_seconds"))
              .otherwise(F.lit(0.0))).cast("double").alias("edf_seconds"))
    ff = tables.frame_files(spark, folder)
    rec, subj = edf.path_keys(F.col("path"))
    fr = ff.select(subj.alias("subject_id")).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("frame_recordings"))
    fl = frames.frame_lines(ff.select("path", "content")).groupBy("subject_id").agg(
        (F.count(F.lit(1)) / F.lit(float(rate_hz))).alias("frame_seconds"))
    rg = tables.tape_registry(spark, folder).groupBy("subject_id").agg(
        F.count_distinct("recording_id").alias("registered"))
    out = e.join(fr, "subject_id", "full").join(fl, "subject_id", "full").join(rg, "subject_id", "full")
    return out.select(
        "subject_id",
        F.coalesce("edf_recordings", F.lit(0)).cast("bigint").alias("edf_recordings"),
        F.coalesce("edf_seconds", F.lit(0.0)).cast("double").alias("edf_seconds"),
        F.coalesce("frame_recordings", F.lit(0)).cast("bigint").alias("frame_recordings"),
        F.coalesce("frame_seconds", F.lit(0.0)).cast("double").alias("frame_seconds"),
        F.coalesce("registered", F.lit(0)).cast("bigint").alias("registered"))


def recording_selection(spark: SparkSession, folder: str,
                        subjects: tuple[str, ...] = ("sbj-0000007",)) -> DataFrame:
    """Archived recordings of the given subjects, numbered in path order per format."""
    from pyspark.sql.window import Window

    def keyed(df: DataFrame, fmt: str) -> DataFrame:
        rec, subj = edf.path_keys(F.col("path"))
        return df.select("path", subj.alias("subject_id"), rec.alias("recording_id"),
                         F.lit(fmt).alias("format"))

    paths = keyed(tables.edf_files(spark, folder), "edf").unionByName(
        keyed(tables.frame_files(spark, folder), "csv"))
    sel = paths.where(F.col("subject_id").isin(list(subjects)))
    w = Window.partitionBy("subject_id", "format").orderBy("path")
    return sel.select("path", "subject_id", "recording_id",
                      F.regexp_extract("recording_id", r"_([^_]*)$", 1).alias("tape"),
                      "format", F.row_number().over(w).cast("int").alias("sequence"))


def bad_channel_report(spark: SparkSession, folder: str, limit: float = 5.0) -> DataFrame:
    """Flat or abnormally noisy channels of all archived recordings, EDF and frame CSV."""
    cols = ["recording_id", "channel", "voltage"]
    edf_samples = montage_normalise(spark, folder, valid_only=True).select(F.lit("edf").alias("format"), *cols)
    csv_samples = frames_to_samples(spark, folder).select(F.lit("csv").alias("format"), *cols)
    return Rec.bad_channels(edf_samples.unionByName(csv_samples), limit)


def live_recording_archive(spark: SparkSession, folder: str, max_pause_us: int = 1_000_000, archive: str | None = None) -> DataFrame:
    """Archive the message stream as recordings of wide frames, so that a monitored period can be reviewed,
    replayed or scored again like any other recording.

    Below ``archive`` the job writes ``frames/<subject>/<recording>.csv`` and ``registry``, which lists the
    recordings with their subjects and times. A rerun replaces both. The registry tells what counts: when
    records that came later join two recordings, the second one's old file stays but is no longer listed.
    """
    names = montage_names(spark, folder)
    samples = messages.decode_messages(tables.messages(spark, folder), distinct=False, voltage="double")
    kept = scratch_path(spark, "live-recordings")
    live_archive.live_frames(samples, names).write.parquet(f"{kept}/frames")
    wide = spark.read.parquet(f"{kept}/frames")
    live_archive.recording_spans(wide, max_pause_us).write.parquet(f"{kept}/spans")
    spans = spark.read.parquet(f"{kept}/spans")

    recorded = live_archive.recorded_frames(wide, spans)
    archive = archive or job_output(spark, "live_recordings", folder)
    write_recording_texts(spark, live_archive.recording_lines(recorded, spans, names), f"{archive}/frames")
    live_archive.registrations(spans).write.mode("overwrite").parquet(f"{archive}/registry")
    return recorded
