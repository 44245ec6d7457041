import datetime as dt
import os


from seriesflow.sources import schemas
from seriesflow.streaming import observations as obs

T = dt.datetime


def records(spark, rows):
    # Made-up statistics records for the test.
    return spark.createDataFrame(
        [(i, o, label, v, None, None, "Definitief", p, None) for i, o, label, v, p in rows],
        schemas.PUMP_PRICES)


def test_stream_restart_matches_batch(spark, scratch):
    src = os.path.join(scratch, "landing")
    part1 = [(1, 10, "2023 zondag 1 januari", 1.5, T(2023, 1, 2)),
             (2, 10, "2023 zondag 1 januari", float("nan"), T(2023, 1, 3)),
             (3, 11, " 2023 maandag 2 januari\t", 1.7, T(2023, 1, 3)),
             (4, 11, "2023 dinsdag 31 februari", 9.9, T(2023, 1, 3)),
             (5, 12, None, 1.0, T(2023, 1, 3))]
    part2 = [(1, 10, "2023 zondag 1 januari", 1.5, T(2023, 1, 2)),     # a redelivered copy
             (6, 10, "2023 zondag 1 januari", 1.6, T(2023, 2, 1)),     # a late revision
             (7, 11, "2023 maandag 2 januari", None, T(2023, 3, 1))]
    base = os.path.join(scratch, "out")
    table, quarantine, ck = f"{base}/table", f"{base}/quarantine", f"{base}/ck"
    records(spark, part1).write.parquet(os.path.join(src, "part1"))
    obs.stream_daily_max(spark, src + "/part1", table, quarantine, ck)
    first = {(r.outlet_id, r.date): r.Eu95 for r in obs.read_daily_max(spark, table).collect()}
    assert first == {(10, dt.date(2023, 1, 1)): 1.5, (11, dt.date(2023, 1, 2)): 1.7}
    # The second delivery lands beside the first; the restarted stream
    # resumes from its checkpoint and only reads the new file.
    records(spark, part2).write.mode("append").parquet(os.path.join(src, "part1"))
    obs.stream_daily_max(spark, src + "/part1", table, quarantine, ck)
    final = {(r.outlet_id, r.date): r.Eu95 for r in obs.read_daily_max(spark, table).collect()}
    assert final == {(10, dt.date(2023, 1, 1)): 1.6, (11, dt.date(2023, 1, 2)): 1.7}
    bad = spark.read.parquet(quarantine).orderBy("ID").collect()
    assert [(r.ID, r.reason) for r in bad] == [(4, "unparseable"), (5, "null")]
    assert sorted(n for n in os.listdir(table) if not n.startswith(".")) == ["batch=0", "batch=1"]


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    rows = [(1, 10, "2023 zondag 1 januari", 1.5, T(2023, 1, 2)),
            (2, 10, "2023 zondag 1 januari", 1.4, T(2023, 1, 5)),
            (3, 10, "2023 zondag 1 januari", None, T(2023, 1, 5)),   # same time, greater ID
            (4, 11, "2023 maandag 2 januari", 1.7, T(2023, 1, 3))]
    all_rows = records(spark, rows)
    table = os.path.join(scratch, "obs")
    obs.upsert_records(spark, records(spark, rows[2:]), table, os.path.join(scratch, "q1"), "late")
    obs.upsert_records(spark, all_rows, table, os.path.join(scratch, "q1"), "all")
    once = sorted(obs.read_latest(spark, table).collect())
    obs.upsert_records(spark, all_rows, table, os.path.join(scratch, "q1"), "all")
    twice = sorted(obs.read_latest(spark, table).collect())
    assert once == twice
    got = {(r.outlet_id, r.ID, r.Eu95) for r in once}
    assert got == {(10, 3, None), (11, 4, 1.7)}
    fresh = os.path.join(scratch, "obs2")
    direct = sorted(obs.upsert_records(spark, all_rows, fresh, os.path.join(scratch, "q4"), "all").collect())
    assert direct == once
