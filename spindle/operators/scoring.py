"""Scoring of sliding windows: gate, order, wavelet, surrogate, entropy, indicator.

The window DataFrames come from :mod:`spindle.operators.windows` (batch) or from the
streaming aggregation; both carry ``points``, the window's non-null samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindle.config import DEFAULT, ScoringConfig
from spindle.functions import udfs
from spindle.operators.windows import gate, ordered_voltages, sliding_windows

WINDOW_KEYS = ("subject_id", "channel", "window_start", "window_end")
RESULT_COLUMNS = ("instr_time", "ingest_time", "subject_id", "channel",
                  "abnormality_indicator", "num_datapoints")


def window_stats(windows: DataFrame) -> DataFrame:
    """Counts and latest instrument time per window."""
    return windows.select(*WINDOW_KEYS, "records", "num_datapoints", "instr_time")


def ordered_series(windows: DataFrame) -> DataFrame:
    """n and the voltages in instrument-time order (ties by the tie-breakers)."""
    return windows.select(
        *WINDOW_KEYS,
        F.size("points").cast("int").alias("n"),
        ordered_voltages(F.col("points")).cast("array<float>").alias("series"))


def completeness_gate(windows: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Whether each window holds enough samples to be scored."""
    return windows.select(*WINDOW_KEYS, "num_datapoints",
                          gate(F.col("num_datapoints"), cfg).alias("passes"))


def _detail(windows: DataFrame) -> DataFrame:
    x = ordered_voltages(F.col("points")).cast("array<double>")
    return (windows.where(F.size("points") >= 1)
            .select(*WINDOW_KEYS, udfs.wavelet_detail_udf(x).alias("detail")))


def wavelet_detail(windows: DataFrame) -> DataFrame:
    """One row per window and coefficient index k of the level-2 db4 detail band."""
    return _detail(windows).select(
        *WINDOW_KEYS, F.posexplode("detail").alias("k", "coefficient")
    ).withColumn("k", F.col("k").cast("int"))


def window_spectrum(windows: DataFrame) -> DataFrame:
    """One row per window and bin k of the detail band's real DFT."""
    spec = _detail(windows).select(*WINDOW_KEYS, udfs.spectrum_udf("detail").alias("X"))
    return spec.select(
        *WINDOW_KEYS,
        F.posexplode(F.arrays_zip(F.col("X.re").alias("re"), F.col("X.im").alias("im"))).alias("k", "bin"),
    ).select(*WINDOW_KEYS, F.col("k").cast("int").alias("k"), "bin.re", "bin.im")


def _with_surrogate(windows: DataFrame, cfg: ScoringConfig, mode: str) -> DataFrame:
    sur = udfs.surrogate_udf(cfg.seed, mode)
    return _detail(windows).withColumn(
        "surrogate", sur("detail", "subject_id", "channel", F.unix_micros("window_end")))


def surrogate_series(windows: DataFrame, cfg: ScoringConfig = DEFAULT, mode: str | None = None) -> DataFrame:
    """One row per window and point t of the phase-randomised surrogate."""
    df = _with_surrogate(windows, cfg, mode or cfg.surrogate_mode)
    return df.select(*WINDOW_KEYS, F.posexplode("surrogate").alias("t", "value")
                     ).withColumn("t", F.col("t").cast("int"))


def approximate_entropy(windows: DataFrame, cfg: ScoringConfig = DEFAULT, mode: str | None = None) -> DataFrame:
    """ApEn of each window's detail band and of its surrogate (both at least 4 long)."""
    apen = udfs.apen_udf(cfg.apen_order, cfg.r_factor)
    df = _with_surrogate(windows, cfg, mode or cfg.surrogate_mode)
    df = df.where((F.size("detail") >= 4) & (F.size("surrogate") >= 4))
    return df.select(*WINDOW_KEYS, apen("detail").alias("apen_detail"),
                     apen("surrogate").alias("apen_surrogate"))


def score_windows(windows: DataFrame, cfg: ScoringConfig = DEFAULT, mode: str | None = None) -> DataFrame:
    """Result rows for windows with ``points``: the indicator is NULL below the gate.

    Short windows hand the kernel a NULL series, so they cost no Python time.
    """
    n = F.col("num_datapoints")
    series = F.when(gate(n, cfg), ordered_voltages(F.col("points")))
    score = udfs.score_column(series, F.col("subject_id"), F.col("channel"),
                              F.unix_micros("window_end"), cfg.seed,
                              mode or cfg.surrogate_mode, cfg.apen_order, cfg.r_factor)
    return windows.select(
        "instr_time",
        F.col("window_end").alias("ingest_time"),
        "subject_id", "channel",
        score.cast("float").alias("abnormality_indicator"),
        n.cast("int").alias("num_datapoints"))


def score_samples(samples: DataFrame, time_col: str = "ingest_time", cfg: ScoringConfig = DEFAULT,
                  tie_cols=("offset", "partition"), dedup_cols=("partition", "offset"),
                  mode: str | None = None, tasks: int | None = None) -> DataFrame:
    """Samples to result rows: window on ``time_col``, gate, order and score."""
    return score_windows(sliding_windows(samples, time_col, cfg, tie_cols, dedup_cols, tasks=tasks), cfg, mode)


def surrogate_significance(windows: DataFrame, surrogates: int = 19, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """Whether each full window's signal is more regular than all of its surrogates; with 19 of them
    that is a one-sided test at the 5 % level."""
    test = udfs.significance_udf(surrogates, cfg.apen_order, cfg.r_factor)
    full = windows.where(gate(F.col("num_datapoints"), cfg))
    found = full.select("subject_id", "channel", "window_end", test(
        ordered_voltages(F.col("points")), "subject_id", "channel", F.unix_micros("window_end")).alias("e"))
    return found.select("subject_id", "channel", "window_end", "e.*", (F.col("e.surrogate_mean") - F.col("e.apen_detail")).alias("mean_indicator"),
                        (F.col("e.apen_detail") < F.col("e.surrogate_min")).alias("significant"))


def score_drift(live: DataFrame, rescored: DataFrame, cfg: ScoringConfig = DEFAULT) -> DataFrame:
    """How far results on record time (``live``) differ from those on instrument time (``rescored``).

    A live result is compared with the rescored one whose window ends at the slide nearest to the live
    one's latest instrument time, so clocks that are off don't matter. Both sets meet in one
    grouping by series and window end; none is computed twice.
    """
    slide = cfg.slide_seconds * 1_000_000
    score = F.col("abnormality_indicator").cast("double")
    nearest = F.floor((F.unix_micros("instr_time") + slide // 2) / slide)
    none = F.lit(None).cast("double")
    both = (live.select("subject_id", "channel", nearest.alias("end"), score.alias("live"), none.alias("rescored"))
            .union(rescored.select("subject_id", "channel", F.floor(F.unix_micros("ingest_time") / slide), none, score)))
    partner = F.max("rescored").over(Window.partitionBy("subject_id", "channel", "end"))
    difference = F.col("live") - F.col("partner")
    return both.withColumn("partner", partner).groupBy("subject_id", "channel").agg(
        F.count("live").alias("live_scored"), F.count("rescored").alias("rescored"), F.count(difference).alias("pairs"),
        F.avg(difference).alias("mean_diff"), F.max(F.abs(difference)).alias("max_abs_diff"))
