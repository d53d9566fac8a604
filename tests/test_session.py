import pytest

from logrove import configure, session


def test_configure_sets_utc_and_preserves_existing_tuning(spark):
    external_session = spark.newSession()
    external_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    external_session.conf.set("spark.sql.shuffle.partitions", "3")
    configure(external_session)
    assert external_session.conf.get("spark.sql.session.timeZone") == "UTC"
    assert external_session.conf.get("spark.sql.shuffle.partitions") == "3"


def test_configure_skips_local_tuning_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    cluster_session = configure(spark.newSession())
    assert all(
        cluster_session.conf.get(key, None) is None for key in session.LOCAL_TUNING_CONF
    )
    assert all(
        cluster_session.conf.get(key) == value
        for key, value in session.CLUSTER_TUNING_CONF.items()
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(type(spark.sparkContext), "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(session, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(spark)
