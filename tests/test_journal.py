from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logrove.schemas import LONG, STRING, struct
from logrove.sources import journal as journals
from logrove.sources.journal import Journal
from tests.support import make_df, values

SCHEMA = struct(key=STRING, value=LONG)


@pytest.fixture
def journal(folder):
    return Journal.keyed(folder, SCHEMA, ["key"], epoch_length=3)


def write(journal, batch_id, **entries):
    rows = [{"key": key, "value": value} for key, value in entries.items()]
    return journal.write(make_df(journal.location.spark, rows, SCHEMA), batch_id)


def content(df):
    return sorted(values(df, "key", "value"))


def test_empty_journal_has_no_rows_or_batches(journal):
    assert content(journal.read()) == [] and journal.last_batch() == -1


def test_upserts_keep_latest_value_across_epochs_and_batch_gaps(journal):
    expected, snapshots = {}, {}
    for batch_id in (0, 1, 3, 4, 10):
        snapshots[batch_id] = sorted(expected.items())
        changes = {"every": batch_id, f"only {batch_id}": batch_id}
        assert write(journal, batch_id, **changes)
        expected |= changes
    assert content(journal.read()) == sorted(expected.items())
    assert {
        batch_id: content(journal.read(before=batch_id)) for batch_id in snapshots
    } == snapshots
    assert journal.last_batch() == 10 and journal.all_versions().count() == 10
    assert all("epoch-4" in file for file in journal.read().inputFiles())


def test_large_batch_is_compacted_on_next_write(journal, monkeypatch):
    monkeypatch.setattr(journals, "EPOCH_BYTES", 10_000)
    write(journal, 0, **{f"key {i}": i for i in range(5000)})
    for batch_id in (1, 2):
        write(journal, batch_id, small=batch_id)
    assert all("epoch-1" in file for file in journal.read().inputFiles())
    assert journal.read().count() == 5001


def test_write_is_idempotent_per_batch_id(journal):
    assert write(journal, 0, a=1)
    assert not write(journal, 0, a=2)
    assert content(journal.changes()) == [("a", 1)]


def test_failed_write_is_ignored(spark, journal):
    with pytest.raises(Exception, match="lost"):
        journal.write(
            spark.range(1).select(
                F.lit("a").alias("key"), F.raise_error("lost").alias("value")
            ),
            0,
        )
    # Simulate a partial file left behind by the failed write.
    (next(Path(journal.location.path).glob("epoch-0/*")) / "part-0.parquet").write_text(
        "deliberately half written"
    )
    assert journal.last_batch() == -1
    assert write(journal, 0, a=1) and content(journal.read()) == [("a", 1)]


def test_journal_without_merge_function_keeps_all_rows(folder):
    journal = Journal(folder, SCHEMA, epoch_length=2)
    for batch_id in range(3):
        write(journal, batch_id, a=1)
    assert content(journal.read()) == [("a", 1)] * 3
