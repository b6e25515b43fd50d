"""Materializing frames with and without a checkpoint folder."""

from palate import session


def test_materialize_checkpoints_when_a_folder_is_set(spark):
    df = session.materialize(spark.range(10))
    assert not df.is_cached
    assert df.count() == 10


def test_materialize_persists_without_a_checkpoint_folder(spark, monkeypatch):
    monkeypatch.setattr(session, "has_checkpoint_dir", lambda _spark: False)
    df = session.materialize(spark.range(10))
    try:
        assert df.is_cached and df.count() == 10
    finally:
        df.unpersist()


def test_fresh_dirs_are_new_and_under_the_checkpoint_folder(spark):
    a, b = session.fresh_dir(spark, "out"), session.fresh_dir(spark, "out")
    assert a != b
    assert a.startswith(session.checkpoint_root(spark).rstrip("/"))
