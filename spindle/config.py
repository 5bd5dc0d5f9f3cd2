"""Defaults of the monitoring pipeline and the fixed montage description.

Every job takes these as parameters; the values here are the ones the
monitoring deployment runs with.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

# Sampling rate of every EEG channel, in Hz.
SAMPLE_RATE_HZ = 256

# The 23 output channels of the bipolar montage, in column order (position 1..23).
# The last one repeats T8-P8 and carries the suffix ".1".
MONTAGE_CHANNELS = (
    "FP1-F7", "F7-T7", "T7-P7", "P7-O1", "FP1-F3", "F3-C3", "C3-P3", "P3-O1",
    "FP2-F4", "F4-C4", "C4-P4", "P4-O2", "FP2-F8", "F8-T8", "T8-P8", "P8-O2",
    "FZ-CZ", "CZ-PZ", "P7-T7", "T7-FT9", "FT9-FT10", "FT10-T8", "T8-P8.1",
)

# Raw tape layouts: tape type -> (signal count, 1-based signal positions dropped to reach the montage).
TAPE_LAYOUTS = {
    "1": (23, ()),
    "2": (24, (24,)),
    "3": (28, (5, 10, 13, 18, 23)),
    "4": (38, (5, 10, 13, 14, 19, 24, 30, 31, 32, 33, 34, 35, 36, 37, 38)),
}

# Daubechies-4 decomposition low-pass taps (eight coefficients).
DB4_LOW = (
    -0.01059740178507, 0.03288301166689, 0.03084138183556, -0.18703481171909,
    -0.02798376941686, 0.63088076792986, 0.71484657055292, 0.23037781330890,
)
# Matching high-pass taps: hi[j] = (-1)^(j+1) * lo[7-j].
DB4_HIGH = tuple(((-1) ** (j + 1)) * DB4_LOW[7 - j] for j in range(8))


def channel_column(name: str) -> str:
    """Column name for a montage channel: lower case, '-' and '.' become '_'."""
    return name.lower().replace("-", "_").replace(".", "_")


MONTAGE_COLUMNS = tuple(channel_column(c) for c in MONTAGE_CHANNELS)


@dataclass(frozen=True)
class ScoringConfig:
    """Window, gate and kernel parameters of the abnormality indicator."""

    window_seconds: int = 16
    slide_seconds: int = 4
    watermark_seconds: int = 4
    rate_hz: int = SAMPLE_RATE_HZ
    tolerance: float = 0.10
    seed: int = 42
    surrogate_mode: str = "half"
    apen_order: int = 2
    r_factor: float = 0.2
    trigger_seconds: int = 5

    @property
    def min_samples(self) -> int:
        """Fewest samples a window needs to be scored: 3,687 for 16 s at 256 Hz."""
        return math.ceil(round((1.0 - self.tolerance) * self.rate_hz * self.window_seconds, 9))

    @property
    def panes_per_window(self) -> int:
        if self.window_seconds % self.slide_seconds:
            raise ValueError("window length must be a multiple of the slide")
        return self.window_seconds // self.slide_seconds


DEFAULT = ScoringConfig()

# Alert threshold used by the dashboards when none is given explicitly.
DEFAULT_ALERT_THRESHOLD = 0.2
