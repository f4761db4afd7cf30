"""Job parameters shared by batch and streaming code."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Time formats accepted for the message's ``dt`` field.
LENIENT = "lenient"
STRICT = "strict"
EPOCH_MILLIS = "epoch_millis"
TIME_FORMATS = (LENIENT, STRICT, EPOCH_MILLIS)

# Document id modes: the id embeds the window's latest event time (stragglers
# that raise it leave a stale document) or the window start (one per window).
LATEST_TIME = "latest_time"
WINDOW_START = "window_start"


@dataclass(frozen=True)
class ReportConfig:
    """Windowing, lateness and sink settings of the report job.

    Durations are in milliseconds. The defaults are the report job's:
    30 s tumbling windows, 10 s of allowed disorder in the watermark, 30 s of
    allowed lateness, ids that embed the latest event time, index ``simindex``
    of type ``simtype`` and a bulk flush after every action.
    """

    window_ms: int = 30_000
    delay_ms: int = 10_000
    lateness_ms: int = 30_000
    time_format: str = LENIENT
    id_mode: str = LATEST_TIME
    index_name: str = "simindex"
    index_type: str | None = "simtype"
    max_id_bytes: int = 512
    max_actions: int = 1
    consumer_group: str = "con1"
    topic: str = "simData"
    # Target rows per ordered bucket when a running maximum is computed over
    # arrival order; bounds the rows one task sorts. None is for input that is no larger.
    rows_per_bucket: int | None = 1_000_000

    def __post_init__(self) -> None:
        if self.time_format not in TIME_FORMATS:
            raise ValueError(f"time_format must be one of {TIME_FORMATS}")
        if self.id_mode not in (LATEST_TIME, WINDOW_START):
            raise ValueError("id_mode must be 'latest_time' or 'window_start'")
        if min(self.window_ms, self.max_actions, 1 if self.rows_per_bucket is None else self.rows_per_bucket) <= 0:
            raise ValueError("window_ms, max_actions and rows_per_bucket must be positive")
        if self.delay_ms < 0 or self.lateness_ms < 0:
            raise ValueError("delay_ms and lateness_ms must not be negative")

    def with_(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT = ReportConfig()
