"""Windows that follow the slowest partition, in batch and on a live topic read in any way."""

import random
from datetime import timedelta

import pytest
from helpers import BASE, at, message, plain_report
from pyspark.sql import functions as F
from pingreport.operators.lateness import classify_by_slowest
from pingreport.operators.reports import revisions
from pingreport.plans.common import valid_messages

RESULT = ["sim", "lonlat", "unix_millis(window_start)", "revision", "fired_by", "unix_millis(latest_ts)", "count"]


def scanned(valid):
    minute = F.unix_seconds(F.date_trunc("minute", "broker_ts"))
    return [tuple(r) for r in valid.select("seq", "partition", F.unix_millis("ts"), "sim", "lonlat", minute).orderBy("seq").collect()]


def results(df):
    return sorted(map(tuple, df.selectExpr(*RESULT).collect()), key=repr)


def test_a_silent_partition_keeps_every_window_open(spark, small_dir):
    valid = valid_messages(spark, small_dir).where("partition = 0")
    assert classify_by_slowest(valid, [0, 99]).where("lateness <> 'on_time'").where("ts >= '1970-01-01'").count() == 0
    one = revisions(classify_by_slowest(valid, [0]))
    expected, _ = plain_report(scanned(valid))
    assert results(one) == sorted((r[:7] for r in expected), key=repr)


@pytest.fixture(scope="module")
def topic():
    """Records of three partitions, made up for the test, of which one lags behind in event time."""
    rng = random.Random(8)
    rows, offsets = [], [0, 0, 0]
    for i in range(240):
        p = rng.randrange(3)
        late = rng.choice([0, 0, 0, 15, 60, 150]) + (40 if p == 2 else 0)
        value = message(at(2 * i - late), f"s{rng.randrange(4)}", "1,1")
        rows.append((None, "simData", p, offsets[p], BASE + timedelta(seconds=i // 3), None, rng.choice([value] * 20 + ["{", None])))
        offsets[p] += 1
    return rows


def check_minutes(minutes, messages, expected, too_late, received):
    got = {r.minute: r for r in minutes.withColumn("minute", F.unix_seconds("minute")).collect()}
    arrived = {r.seq: r.m for r in messages.select("seq", F.unix_seconds(F.date_trunc("minute", "broker_ts")).alias("m")).collect()}
    last = max(arrived.values())
    for minute, row in got.items():
        fired = [r[6] for r in expected if (last if r[7] is None else r[7]) == minute]
        assert (row.firings, row.covered) == (len(fired), sum(fired))
        assert (row.received, row.too_late) == (sum(m == minute for m in arrived.values()), sum(arrived[s] == minute for s in too_late))
    assert sum(r.received for r in got.values()) == received
