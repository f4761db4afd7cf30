import random
from datetime import timedelta

from helpers import BASE

from pingreport.plans.late import late_distinct
from pingreport.sources.tables import LATE_RECORDS_SCHEMA
from pingreport.streaming.landing import LateLanding

HORIZON_S = 60


def plain(records):
    """Positions that stay, from one scan; ``records`` are in offset order within their partition."""
    appended, last, out = {}, {}, []
    for partition, offset, broker, _, value in records:
        now = appended[partition] = max(broker, appended.get(partition, broker))
        before = last.get((partition, value))
        last[partition, value] = now
        if value and value.count("\t") == 2 and (before is None or now - before > timedelta(seconds=HORIZON_S)):
            out.append((partition, offset))
    return sorted(out)


def test_copies_within_the_horizon_go(spark, tmp_path):
    rng = random.Random(4)
    records, clock = [], BASE
    for i in range(300):
        clock += timedelta(seconds=rng.choice([0, 1, 5, 20]))
        jump = timedelta(seconds=rng.choice([0, 0, 0, -90]))
        value = rng.choice([f"{rng.randrange(12)}000\ts\t1,1"] * 9 + [None, "unreadable"])
        records.append((i % 2, i * 3, clock + jump, None, value))
    landed = []
    for name, cuts in ("one", [300]), ("few", [1, 140, 141, 300]):
        landing, start = LateLanding(str(tmp_path / name), HORIZON_S * 1000), 0
        for batch_id, end in enumerate(cuts):
            for _ in range(1 + (batch_id == 1)):
                landing(spark.createDataFrame(records[start:end], LATE_RECORDS_SCHEMA), batch_id)
            start = end
        landed.append(sorted((r.partition, r.offset) for r in landing.landed(spark).collect()))
    assert landed[0] == landed[1] == plain(records)
    assert LateLanding(str(tmp_path / "empty")).landed(spark).collect() == []
