"""The stored replica of rentals: merges into a filled table, reruns and stopped runs. All rentals are made up."""

from __future__ import annotations

import datetime as dt
import random

from builders import T0, frame
from reelhouse.plans import quality
from reelhouse.session import scratch_path


def _version(rental, day, back=None):
    return {"rental_id": rental, "rental_date": T0, "inventory_id": 11, "customer_id": 1, "staff_id": 1,
            "return_date": back and T0 + dt.timedelta(days=back), "last_update": T0 + dt.timedelta(days=day)}


def _held(replica):
    return {r["rental_id"]: (r["last_update"], r["return_date"], len(r["captured"])) for r in replica.read().collect()}


def test_any_split_and_order_gives_the_newest_versions(spark):
    rng = random.Random(6)
    rows = [_version(rng.randrange(-20, 60), day, rng.choice([None, day])) for day in range(120)]
    want = {}
    for r in rows:
        _, _, seen = want.get(r["rental_id"], (None, None, 0))
        want[r["rental_id"]] = (r["last_update"], r["return_date"], seen + 1)
    rng.shuffle(rows)
    replica = quality.rental_replica(spark, scratch_path(spark, "replica"), bucket_keys=16)
    for part in (rows[:50], rows[30:90], rows[70:]):  # overlapping extracts
        replica.merge(frame(spark, "rental", part))
    assert _held(replica) == want
    commits = replica._commits().count()
    assert replica.merge(frame(spark, "rental", rows)).count() == 0
    assert replica._commits().count() == commits


def test_merge_reports_changes_and_reads_only_their_buckets(spark):
    replica = quality.rental_replica(spark, scratch_path(spark, "replica"), bucket_keys=10)
    replica.merge(frame(spark, "rental", [_version(i, 1) for i in range(40)]))
    before = set(replica.read().inputFiles())
    changes = replica.merge(frame(spark, "rental", [_version(3, 5, 5), _version(5, 0), _version(41, 2), _version(7, 1)]))
    got = {r["rental_id"]: (r["return_date"], r["old"] and r["old"]["last_update"]) for r in changes.collect()}
    assert got == {3: (T0 + dt.timedelta(days=5), T0 + dt.timedelta(days=1)), 41: (None, None)}
    after = set(replica.read().inputFiles())
    assert len(before & after) == 3  # of four buckets only the first has been rewritten
    assert not any("bucket=0" in f for f in before & after)


def test_a_stopped_merge_is_invisible(spark, monkeypatch):
    replica = quality.rental_replica(spark, scratch_path(spark, "replica"), bucket_keys=10)
    replica.merge(frame(spark, "rental", [_version(1, 1)]))
    held = _held(replica)
    later = frame(spark, "rental", [_version(1, 2), _version(2, 2)])
    with monkeypatch.context() as stop:
        stop.setattr(spark, "createDataFrame", None)  # the run ends just before its commit
        try:
            replica.merge(later)
        except TypeError:
            pass
    assert _held(replica) == held
    assert replica.merge(later).count() == 2
