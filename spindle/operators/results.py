"""Reads of the result table: deduplication, alerts, episodes and dashboard views.

The result table is appended at least once per window, so every reader starts
from :func:`dedup_results`. All groupings here are keyed by subject, channel and
window end (or coarser time buckets) and aggregate partially before the shuffle.
Per-series window functions only run over alert rows, which the seven-day
history bounds to 151,200 windows per series.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.config import MONTAGE_CHANNELS, channel_column
from spindle.functions.timeutil import MICROS_PER_DAY, floor_to, utc_date
from spindle.operators.ranking import global_position

RESULT_COLUMNS = ("instr_time", "ingest_time", "subject_id", "channel",
                  "abnormality_indicator", "num_datapoints")
RESULT_KEY = ("subject_id", "channel", "ingest_time")
SLIDE_MICROS = 4_000_000


def is_scored(x: Column) -> Column:
    """A score exists: neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def is_alert(x: Column, threshold: float) -> Column:
    """Strictly above the threshold; NULL and NaN never alert (Spark orders NaN
    above every number, so it is excluded explicitly)."""
    return F.coalesce(is_scored(x) & (x > F.lit(threshold)), F.lit(False))


def dedup_results(results: DataFrame) -> DataFrame:
    """One row per subject, channel and window end (rows without a window end are
    dropped). Among copies keep the greatest num_datapoints, then the greatest
    indicator (NULL and NaN lowest), then the latest instr_time."""
    x = F.col("abnormality_indicator")
    rank = F.struct(
        F.col("num_datapoints").alias("n"),
        F.when(is_scored(x), x).alias("score"),
        F.col("instr_time").alias("t"),
        F.isnan(x).alias("nan"),
        F.struct(*RESULT_COLUMNS).alias("row"))
    best = (results.where(F.col("ingest_time").isNotNull())
            .groupBy(*RESULT_KEY).agg(F.max(rank).alias("best")))
    return best.select(*[F.col(f"best.row.{c}").alias(c) for c in RESULT_COLUMNS])


def latest_per_series(results: DataFrame) -> DataFrame:
    """The result with the greatest window end of every subject and channel."""
    best = results.groupBy("subject_id", "channel").agg(
        F.max(F.struct(F.col("ingest_time").alias("k"), F.struct(*RESULT_COLUMNS).alias("row"))).alias("b"))
    return best.select(*[F.col(f"b.row.{c}").alias(c) for c in RESULT_COLUMNS])


def threshold_alerts(results: DataFrame, threshold: float) -> DataFrame:
    return results.where(is_alert(F.col("abnormality_indicator"), threshold))


def _episode_ids(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number runs of window ends that follow one another exactly one slide apart."""
    w = Window.partitionBy(*keys).orderBy("ingest_time")
    gap = F.unix_micros("ingest_time") - F.unix_micros(F.lag("ingest_time").over(w))
    start = F.when(gap == F.lit(SLIDE_MICROS), 0).otherwise(1)
    return (df.withColumn("_start", start)
            .withColumn("_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def alert_episodes(results: DataFrame, threshold: float) -> DataFrame:
    """Merge each series' consecutive alert windows into episodes."""
    alerts = threshold_alerts(results, threshold).select(
        "subject_id", "channel", "ingest_time", "abnormality_indicator")
    ep = _episode_ids(alerts, ["subject_id", "channel"])
    peak = F.max(F.struct(F.col("abnormality_indicator").alias("x"),
                          (-F.unix_micros("ingest_time")).alias("neg_t")))
    out = ep.groupBy("subject_id", "channel", "_episode").agg(
        F.min("ingest_time").alias("first_end"), F.max("ingest_time").alias("last_end"),
        F.count(F.lit(1)).cast("int").alias("windows"), peak.alias("p"))
    return out.select("subject_id", "channel", "first_end", "last_end", "windows",
                      F.col("p.x").cast("float").alias("peak"),
                      F.timestamp_micros(-F.col("p.neg_t")).alias("peak_end"))


def subject_alert_episodes(results: DataFrame, threshold: float) -> DataFrame:
    """Merge the alerts of all channels of a subject into episodes of consecutive
    window ends."""
    alerts = threshold_alerts(results, threshold)
    x = F.col("abnormality_indicator")
    per_end = alerts.groupBy("subject_id", "ingest_time").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.collect_set("channel").alias("chs"),
        F.min(F.struct((-x).alias("neg_x"), F.col("channel").alias("ch"))).alias("p"))
    ep = _episode_ids(per_end, ["subject_id"])
    out = ep.groupBy("subject_id", "_episode").agg(
        F.min("ingest_time").alias("first_end"), F.max("ingest_time").alias("last_end"),
        F.count(F.lit(1)).cast("int").alias("windows"),
        F.sum("alerts").alias("alerts"),
        F.size(F.array_distinct(F.flatten(F.collect_list("chs")))).cast("bigint").alias("channels"),
        F.min("p").alias("p"))
    return out.select("subject_id", "first_end", "last_end", "windows", "alerts", "channels",
                      (-F.col("p.neg_x")).cast("float").alias("peak"),
                      F.col("p.ch").alias("peak_channel"))


def episode_excerpts(samples: DataFrame, results: DataFrame, threshold: float, margin_seconds: int = 10,
                     window_seconds: int = 16, block_seconds: int = 60) -> DataFrame:
    """The signal of all of a subject's channels around each of its alert episodes: subject_id, first_end,
    last_end, channel, instr_time, voltage and alerting (the channel has an alert in the episode).

    Samples and episodes meet by subject and block of time, so neither a subject's whole signal nor all its
    episodes are compared. Of samples equal in channel and instrument time the first counts.
    """
    alerts = threshold_alerts(results, threshold).select("subject_id", "ingest_time", "channel")
    episodes = subject_alert_episodes(results, threshold).select("subject_id", "first_end", "last_end")
    ends = episodes.select("*", F.explode(F.sequence("first_end", "last_end", F.expr(f"INTERVAL {SLIDE_MICROS // 1_000_000} SECONDS"))).alias("ingest_time"))
    episodes = ends.join(alerts, ["subject_id", "ingest_time"]).groupBy("subject_id", "first_end", "last_end").agg(F.collect_set("channel").alias("alerting"))

    block = block_seconds * 1_000_000
    begin = F.unix_micros("first_end") - (window_seconds + margin_seconds) * 1_000_000
    end = F.unix_micros("last_end") + margin_seconds * 1_000_000
    spans = episodes.select("*", begin.alias("begin"), end.alias("end"), F.explode(F.sequence(F.floor(begin / block), F.floor(end / block))).alias("block"))
    time = F.unix_micros("ingest_time")
    near = (samples.where(F.col("voltage").isNotNull()).withColumn("block", F.floor(time / block)).join(spans, ["subject_id", "block"])
            .where((time >= F.col("begin")) & (time < F.col("end"))))
    first = F.min(F.struct("partition", "offset", "voltage")).alias("first")
    found = near.groupBy("subject_id", "first_end", "last_end", "channel", "instr_time").agg(first, F.first("alerting").alias("alerting"))
    return found.select("subject_id", "first_end", "last_end", "channel", "instr_time", "first.voltage",
                        F.array_contains("alerting", F.col("channel")).alias("alerting"))


def threshold_sweep(results: DataFrame, thresholds: Sequence[Decimal]) -> DataFrame:
    """What each of ``thresholds`` would have caused: threshold, episodes, subjects with one, share of monitored
    windows with an alert, and episodes per monitored day.

    One pass answers all thresholds. Each subject's window counts by how many thresholds its greatest
    score exceeds; it begins an episode at those that the window one slide before doesn't exceed.
    ``results`` must be deduplicated.
    """
    levels = sorted(set(thresholds))
    score = F.col("abnormality_indicator")
    # compared as in ``is_alert``
    above = F.size(F.filter(F.array(*[F.lit(float(t)) for t in levels]), lambda t: score.cast("double") > t))
    windows = results.where(is_scored(score)).groupBy("subject_id", "ingest_time").agg(F.max(above).alias("above"))
    # every row is one window and the one before the next, so both come from a single scan
    window = lambda end, own, before: F.struct(end.alias("end"), own.cast("int").alias("own"), before.cast("int").alias("before"))
    pairs = windows.select("subject_id", F.inline(F.array(
        window(F.col("ingest_time"), F.col("above"), F.lit(None)),
        window(F.timestamp_micros(F.unix_micros("ingest_time") + SLIDE_MICROS), F.lit(None), F.col("above")))))
    pairs = pairs.groupBy("subject_id", "end").agg(F.max("own").alias("own"), F.coalesce(F.max("before"), F.lit(0)).alias("before")).where("own is not null")
    # counts of windows by the two levels, and of subjects by the highest one: as many rows as levels squared
    steps = pairs.groupBy("subject_id", "own", "before").agg(F.count("*").alias("n"))
    top = steps.groupBy("subject_id").agg(F.max("own").alias("own")).groupBy("own").agg(F.count("*").alias("subjects"))
    counts = steps.groupBy("own", "before").agg(F.sum("n").alias("n"), F.lit(0).cast("bigint").alias("subjects"))
    counts = counts.union(top.select("own", F.lit(None).cast("int"), F.lit(0).cast("bigint"), "subjects"))
    grid = results.sparkSession.createDataFrame(list(enumerate(levels)), "level int, threshold decimal(3,2)")
    exceeds = F.coalesce(F.col("own") > F.col("level"), F.lit(False))
    begins = exceeds & (F.col("before") <= F.col("level"))
    sums = grid.join(F.broadcast(counts.groupBy().agg(F.collect_list(F.struct("own", "before", "n", "subjects")).alias("all"))))
    sums = sums.select("level", "threshold", F.inline_outer("all")).groupBy("threshold").agg(
        F.coalesce(F.sum(F.when(begins, F.col("n"))), F.lit(0)).alias("episodes"), F.coalesce(F.sum(F.when(exceeds, F.col("subjects"))), F.lit(0)).alias("subjects"),
        F.coalesce(F.sum(F.when(exceeds, F.col("n"))), F.lit(0)).alias("alerts"), F.sum("n").alias("monitored"))
    monitored = F.when(F.col("monitored") > 0, F.col("monitored"))
    days = monitored * SLIDE_MICROS / MICROS_PER_DAY
    return sums.select("threshold", "episodes", "subjects", (F.col("alerts") / monitored).alias("alert_share"), (F.col("episodes") / days).alias("episodes_per_day"))


def subject_alert_counts(results: DataFrame, threshold: float) -> DataFrame:
    """Per subject and UTC day of the window end: results, scored, alerts, alerting
    channels and the first alert."""
    x = F.col("abnormality_indicator")
    alert = is_alert(x, threshold)
    return results.groupBy("subject_id", utc_date(F.col("ingest_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count(F.when(is_scored(x), 1)).alias("scored"),
        F.count(F.when(alert, 1)).alias("alerts"),
        F.count_distinct(F.when(alert, F.col("channel"))).alias("alert_channels"),
        F.min(F.when(alert, F.col("ingest_time"))).alias("first_alert"))


def indicator_time_buckets(results: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per subject, channel and minute: counts and mean, min, max of scored values."""
    x = F.col("abnormality_indicator")
    sx = F.when(is_scored(x), x.cast("double"))
    return results.groupBy("subject_id", "channel",
                           floor_to(F.col("ingest_time"), bucket_seconds).alias("minute")).agg(
        F.count(F.lit(1)).alias("results"), F.count(sx).alias("scored"),
        F.avg(sx).alias("mean_indicator"), F.min(sx).alias("min_indicator"),
        F.max(sx).alias("max_indicator"))


def indicator_quantiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel: exact count of scored results and approximate p50, p90, p99
    (rank error at most 1/accuracy of the count)."""
    x = F.col("abnormality_indicator")
    scored = results.where(is_scored(x)).select("channel", x.cast("double").alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    out = scored.groupBy("channel").agg(F.count(F.lit(1)).alias("scored"), q.alias("q"))
    return out.select("channel", "scored", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def indicator_channel_pivot(results: DataFrame, channels=MONTAGE_CHANNELS) -> DataFrame:
    """One row per subject: the latest scored indicator of each montage channel."""
    x = F.col("abnormality_indicator")
    latest = (results.where(is_scored(x) & F.col("channel").isin(list(channels)))
              .groupBy("subject_id", "channel")
              .agg(F.max(F.struct("ingest_time", x.alias("x"))).alias("b")))
    wide = latest.groupBy("subject_id").pivot("channel", list(channels)).agg(F.first("b.x"))
    as_of = (results.where(is_scored(x)).groupBy("subject_id")
             .agg(F.max("ingest_time").alias("as_of")))
    out = as_of.join(wide, "subject_id", "left")
    return out.select("subject_id", "as_of",
                      *[F.col(f"`{c}`").cast("float").alias(channel_column(c)) for c in channels])


def window_completeness_summary(results: DataFrame, nominal: int = 4096) -> DataFrame:
    """Per subject and channel: windows, too short (NULL), failed (NaN), overfull."""
    x = F.col("abnormality_indicator")
    out = results.groupBy("subject_id", "channel").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(x.isNull(), 1)).alias("gated"),
        F.count(F.when(F.isnan(x), 1)).alias("failed"),
        F.count(F.when(F.col("num_datapoints") > F.lit(nominal), 1)).alias("overfull"))
    return out.withColumn(
        "scored_share",
        ((F.col("windows") - F.col("gated") - F.col("failed")) / F.col("windows")).cast("double"))


def timeline(results: DataFrame, column: str, value: str, start, end, tie: str) -> DataFrame:
    """Results of one subject or channel with start <= instr_time < end, numbered
    newest first (instr_time, then window end descending, then ``tie`` ascending)."""
    rows = results.where((F.col(column) == F.lit(value))
                         & (F.col("instr_time") >= F.lit(start).cast("timestamp"))
                         & (F.col("instr_time") < F.lit(end).cast("timestamp")))
    return global_position(rows, [F.col("instr_time").desc(), F.col("ingest_time").desc(),
                                  F.col(tie).asc()])


def with_instr_date(results: DataFrame) -> DataFrame:
    return results.withColumn("instr_date", utc_date(F.col("instr_time")))

