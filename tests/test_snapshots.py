from pyspark.sql import functions as F

from parlance.operators import conversations as C
from parlance.plans import snapshots
from parlance.sources import read_table


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*C.THREAD_COLUMNS).collect()), key=str)


def test_updates_in_parts_give_the_whole_fold(spark, odd_dir, tmp_path):
    store = str(tmp_path / "store")
    events = read_table(spark, odd_dir, "conversation_events")
    cuts = events.approxQuantile("seq", [0.3, 0.6], 0.0)
    parts = [events.filter(F.col("seq") <= cuts[0]),
             # The middle part repeats events of the first.
             events.filter((F.col("seq") > cuts[0] / 2) & (F.col("seq") <= cuts[1])),
             events.filter(F.col("seq") > cuts[1])]
    for part in parts:
        snapshots.update_snapshot(spark, part, store, buckets=4)
    whole = _sorted(C.conversation_snapshot(events))
    assert whole and _sorted(snapshots.current_conversations(spark, store)) == whole
    snapshots.update_snapshot(spark, events, store)
    assert _sorted(snapshots.current_conversations(spark, store)) == whole


def test_only_touched_buckets_are_rewritten(spark, sf001, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    events = read_table(spark, sf001, "conversation_events")
    assert len(snapshots.update_snapshot(spark, events, store, buckets=16)) > 8
    before = snapshots.current_conversations(spark, store)
    last, one = events.agg(F.max("seq")).first()[0], before.filter("status = 'active'").orderBy("id").first()["id"]
    new = events.limit(1).select(F.lit(last + 1).alias("seq"), F.lit(one).alias("conversation_id"), F.lit("cancel").alias("kind"),
                                 *[c for c in events.columns if c not in ("seq", "conversation_id", "kind")])
    old = _sorted(before)

    # An update that stops before its last step shows nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", None, raising=False)
        try:
            snapshots.update_snapshot(spark, new, store)
        except TypeError:
            pass
    assert _sorted(snapshots.current_conversations(spark, store)) == old

    assert len(snapshots.update_snapshot(spark, new, store)) == 1
    now = _sorted(snapshots.current_conversations(spark, store))
    changed = set(now) - set(old)
    assert len(now) == len(old) and [(r[0], r[4]) for r in changed] == [(one, "cancelled")]


def test_a_store_without_updates_is_empty(spark, tmp_path):
    assert snapshots.current_conversations(spark, str(tmp_path / "none")).collect() == []
    events = read_table(spark, str(tmp_path), "conversation_events")
    assert snapshots.update_snapshot(spark, events, str(tmp_path / "none")) == []
