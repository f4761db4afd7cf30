"""Jobs over stored tables against plain Python over the same pings."""

import json
from collections import Counter, defaultdict

import pytest
from helpers import plain_report
from pyspark.sql import functions as F

from pingreport.operators.parse import parse_pings
from pingreport.plans import audits, parsing
from pingreport.plans.common import parsed_archive, parsed_messages, valid_messages
from pingreport.sources.tables import read_messages

WINDOW = 30_000
MS = "unix_millis({0}) as {0}"


@pytest.fixture(scope="module")
def pings(spark, small_dir):
    """Valid pings in order of arrival, times in milliseconds."""
    valid = valid_messages(spark, small_dir).selectExpr("seq", "partition", MS.format("ts"), "sim", "lonlat", MS.format("broker_ts"))
    return valid.orderBy("seq").collect()


@pytest.fixture(scope="module")
def classes(pings):
    """The lateness class of each arrival number, and every result of the report."""
    results, too_late = plain_report([(r.seq, 0, r.ts, r.sim, r.lonlat, 0) for r in pings])
    late_allowed = {r[4] for r in results if r[4] is not None}
    return {r.seq: "too_late" if r.seq in set(too_late) else "late_allowed" if r.seq in late_allowed else "on_time" for r in pings}, results


def windows(pings):
    out = defaultdict(list)
    for r in pings:
        out[r.sim, r.lonlat, r.ts - r.ts % WINDOW].append(r)
    return out


def table(df, *times):
    """Rows as tuples, the named times in milliseconds."""
    return sorted(map(tuple, df.selectExpr(*(MS.format(c) if c in times else f"`{c}`" for c in df.columns)).collect()), key=repr)


def test_delays_and_clocks(spark, small_dir, pings):
    bounds = [0, 1, 5, 10, 30, 60, 300, 3600]
    buckets = Counter(max([-1, *(b for b in bounds if r.broker_ts - r.ts >= b * 1000)]) for r in pings)
    assert table(audits.arrival_delay_histogram(spark, small_dir)) == sorted(((b, n, n / len(pings)) for b, n in buckets.items()), key=repr)
    ahead, total = defaultdict(list), Counter(r.sim for r in pings)
    for r in pings:
        if r.ts - r.broker_ts > 60_000:
            ahead[r.sim].append(r.ts - r.broker_ts)
    assert table(audits.clock_skew_audit(spark, small_dir)) == sorted(((s, len(v), total[s], max(v)) for s, v in ahead.items()), key=repr)


def test_rejects_sizes_and_retries(spark, small_dir):
    messages = parsed_messages(spark, small_dir).select("partition", "offset", "value", "reason", "lonlat", F.unix_millis(F.date_trunc("hour", "broker_ts")).alias("hour")).collect()
    hours, reasons = Counter(r.hour for r in messages), Counter((r.hour, r.reason) for r in messages if r.reason)
    assert table(parsing.reject_reason_counts(spark, small_dir), "hour") == sorted(((*k, n, hours[k[0]], n / hours[k[0]]) for k, n in reasons.items()), key=repr)
    per, copies = defaultdict(list), defaultdict(list)
    for r in messages:
        per[r.partition].append((None if r.value is None else len(r.value.encode()), len(r.lonlat or "") > 64))
        if r.value is not None:
            copies[r.partition, r.value].append(r.offset)
    sizes = [(p, len(v), sum(n is None for n, _ in v), max(n or 0 for n, _ in v), sum(n or 0 for n, _ in v), sum(long for _, long in v)) for p, v in per.items()]
    assert table(audits.message_size_stats(spark, small_dir)) == sorted(sizes, key=repr)
    repeated = [(*k, len(v), min(v), max(v)) for k, v in copies.items() if len(v) > 1]
    assert repeated and table(audits.retry_duplicates(spark, small_dir)) == sorted(repeated, key=repr)


def test_field_census_counts_plain_objects(spark, small_dir):
    """Strict JSON is counted apart; lenient messages can only add to it."""
    fields = Counter()
    for r in read_messages(spark, small_dir).select("value").collect():
        try:
            doc = json.loads(r.value or "")
        except ValueError:
            continue
        fields.update(list(doc) if isinstance(doc, dict) else ())
    got = {r.field: r.messages for r in parsing.json_field_census(spark, small_dir).collect()}
    assert fields.keys() <= got.keys() and all(got[f] >= n for f, n in fields.items())
    assert got["dt"] <= fields["dt"] * 1.1


def report_of(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.sim, r.lonlat, r.ts - r.ts % WINDOW].append(r.ts)
    return out


def test_published_pings_read_back(spark, small_dir):
    published = audits.ping_publish_roundtrip(spark, small_dir)
    again = parse_pings(published).where("reason is null").selectExpr("sim", "lonlat", "unix_millis(ts) div 1000").collect()
    archive = parsed_archive(spark, small_dir).where("reason is null").selectExpr("sim", "lonlat", "unix_millis(ts) div 1000").collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, archive))
