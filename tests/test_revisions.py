"""Label features under late, corrected and repeated deliveries. The deliveries are made up for the tests."""

import datetime as dt
import glob
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.plans import features as FT
from panelcast.plans import panels as PP
from panelcast.plans import preset as P
from panelcast.plans import revisions
from panelcast.sources.envelope import DELIVERY_KEYS

START = dt.date(2024, 3, 1)
WINDOWS = (2, 5, 60)


def made_up_deliveries(seed=1, days=30):
    """(delivery_id, date, shard, sent_at, cell) with gaps, resends, late copies, lost players and broken cells."""
    rng, out = random.Random(seed), []
    for d in range(days):
        if rng.random() < 0.1:
            continue
        for shard in (0, 1):
            arrivals = [0 if rng.random() < 0.85 else rng.randint(1, 12)] + [rng.randint(0, 9) for _ in range(rng.choice([0, 0, 0, 1, 2]))]
            for late in arrivals:
                players = [p for p in (range(1, 4) if shard == 0 else range(3, 7)) if rng.random() < 0.8]
                cell = json.dumps([{"playerId": p, **{t: rng.choice([None, rng.randint(0, 100), 0.5]) for t in P.TARGETS}} for p in players])
                date = START + dt.timedelta(d)
                sent = dt.datetime.combine(date + dt.timedelta(late), dt.time(rng.randint(0, 23), rng.randint(0, 59)))
                out.append((len(out), int(date.strftime("%Y%m%d")), shard, sent, cell if rng.random() < 0.95 else "nan"))
    return out


@pytest.fixture(scope="module")
def made_up_root(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = f"delivery_id long, date int, shard int, sent_at timestamp_ntz, {P.LABEL_FEED} string"
    spark.createDataFrame(made_up_deliveries(), schema).repartition(3).write.parquet(f"{root}/envelope.parquet")
    spark.createDataFrame([(p, p != 5, None) for p in range(1, 8)], "playerId long, playerForTestSetAndFuturePreds boolean, mlbDebutDate date").write.parquet(
        f"{root}/players.parquet")
    return root


def rows(df):
    return {(r.date, r.playerId): tuple(r)[2:] for r in df.collect()}


def alike(a, b):
    return a.keys() == b.keys() and all(x == y or x is not None and y is not None and abs(x - y) <= 1e-9 * abs(x)
                                        for k in a for x, y in zip(a[k], b[k]))


def test_a_refreshed_table_equals_a_rebuilt_one(spark, made_up_root):
    env = PP.envelope(spark, made_up_root).select(*DELIVERY_KEYS, P.LABEL_FEED).persist()
    whole = rows(FT.trailing_label_mean(spark, made_up_root, WINDOWS, skip=2))
    cut = env.selectExpr("percentile(delivery_id, 0.6)").first()[0]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = revisions.stored_label_means(spark, made_up_root, path, WINDOWS, skip=2)
    table.build(env.where(F.col("delivery_id") <= cut))
    before = rows(table.table())
    changes = {}
    # The later deliveries come in two batches, the latest first, and one of them twice.
    for part in ("delivery_id % 3 = 0", "delivery_id % 3 != 0", "delivery_id % 3 = 0"):
        files = set(glob.glob(f"{path}/features/date=*/*.parquet"))
        found = table.refresh(env.where((F.col("delivery_id") > cut) & F.expr(part))).collect()
        rewritten = {f.split("date=")[1][:10] for f in files ^ set(glob.glob(f"{path}/features/date=*/*.parquet"))}
        assert rewritten == {str(r.date) for r in found}
        changes.update({(r.date, r.playerId): r.change for r in found})
        last = found
    assert not last
    after = rows(table.table())
    assert alike(after, whole)
    assert after.keys() - before.keys() == {k for k in changes if k in after and k not in before}
    assert {k for k in before if k not in after or not alike({k: before[k]}, {k: after[k]})} <= changes.keys()


def test_an_interrupted_refresh_is_finished_by_the_next(spark, made_up_root, monkeypatch):
    env = PP.envelope(spark, made_up_root).select(*DELIVERY_KEYS, P.LABEL_FEED)
    table = revisions.stored_label_means(spark, made_up_root, tempfile.mkdtemp(prefix="run-", dir="/tmp"), WINDOWS, skip=2)
    table.build(env.where("delivery_id < 30"))

    def stop(step):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(table, "_propagate", stop)
        with pytest.raises(RuntimeError):
            table.refresh(env.where("delivery_id >= 30"))
    table.refresh(env.where("delivery_id = 3"))
    assert alike(rows(table.table()), rows(FT.trailing_label_mean(spark, made_up_root, WINDOWS, skip=2)))


@pytest.mark.parametrize("n", [3, 30])
def test_features_as_delivered_match_a_rebuild_for_each_day(spark, made_up_root, n):
    env = PP.envelope(spark, made_up_root)
    got = rows(revisions.as_delivered_features(spark, made_up_root, n))
    labels = PP.engagement_label_panel(spark, made_up_root)
    assert got.keys() == rows(labels).keys()
    universe = PP.universe(spark, made_up_root).select("playerId")
    records = PP.tracked_records(PP.explode_feed(env.withColumn("sent", F.col("sent_at")), P.LABEL_FEED, ["playerId", *P.TARGETS]), universe)
    parsed = records.select("delivery_id", "playerId", "pos", *[PP.coerce_numeric(t).alias(t) for t in P.TARGETS]).collect()
    slots = [(r.date, r.shard, r.sent_at, r.delivery_id) for r in env.collect()]
    for day in sorted({d for d, _ in got}):
        current = {}
        for date, shard, sent, i in sorted(slots, key=lambda s: s[2:]):
            date = dt.datetime.strptime(str(date), "%Y%m%d").date()
            if sent.date() <= day and date <= day:
                current[date, shard] = i
        where = {i: k for k, i in current.items()}
        panel = {}
        for r in sorted((r for r in parsed if r.delivery_id in where), key=lambda r: (where[r.delivery_id][1], r.pos)):
            panel[where[r.delivery_id][0], r.playerId] = [r[t] for t in P.TARGETS]
        axis = sorted({d for d, _ in panel})[-n:]
        for date, player in got:
            if date == day:
                own = [panel[d, player] for d in axis if (d, player) in panel]
                want = [[x[i] for x in own if x[i] is not None] for i in range(4)]
                assert alike({0: got[date, player]}, {0: [sum(x) / len(x) if x else None for x in want]}), (date, player)
