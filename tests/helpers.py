"""Building message tables in memory and comparing DataFrames with expected results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone

import pandas as pd

from pingreport.sources.tables import MESSAGES_SCHEMA

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def message(dt, sim, lonlat="116.397128,39.916527") -> str:
    return json.dumps({"dt": dt, "sim": sim, "lonlat": lonlat})


def at(seconds: float) -> str:
    return (BASE + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def messages_df(spark, values, partition=0):
    """A topic table with one record per value, arriving in list order."""
    rows = [
        (i + 1, "simData", partition, i, BASE + timedelta(seconds=i), None, v)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas DataFrame as sortable tuples, nulls and floats made comparable."""
    pdf = df if isinstance(df, pd.DataFrame) else df.toPandas()
    pdf = _normal(pdf)
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA:
                row.append((0, ""))
            elif isinstance(v, float):
                row.append((1, round(v, 9)))
            elif isinstance(v, pd.Timestamp):
                row.append((1, v.to_pydatetime().isoformat()))
            elif hasattr(v, "item"):
                row.append((1, v.item()))
            else:
                row.append((1, v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected) -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    assert a == e


def plain_report(pings, partitions=(0,), window=30_000, delay=10_000, lateness=30_000):
    """Results, too-late arrival numbers and counts per minute from one scan over pings in order of arrival.

    ``pings`` are tuples ``(seq, partition, t_ms, sim, lonlat, minute)``. Windows follow the slowest of ``partitions``.
    """
    reached = dict.fromkeys(partitions, 0)
    wm = lambda: min(reached.values()) - delay
    on, late, out, too_late, fired_at = {}, {}, [], [], {}
    for seq, partition, t, sim, lonlat, minute in pings:
        start = t - t % window
        key, end = (sim, lonlat, start), start + window
        if wm() < end - 1:
            on.setdefault(key, []).append(t)
        elif wm() < end - 1 + lateness:
            late.setdefault(key, []).append(t)
            counted = on.get(key, []) + late[key]
            out.append((*key, len(late[key]), seq, max(counted), len(counted), minute))
        else:
            too_late.append(seq)
        before = wm()
        reached[partition] = max(reached[partition], t)
        if wm() > before:
            for k in on:
                if k not in fired_at and wm() >= k[2] + window - 1:
                    fired_at[k] = minute
    out += [(*k, 0, None, max(times), len(times), fired_at.get(k)) for k, times in on.items()]
    return out, too_late
