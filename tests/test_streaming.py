import datetime as dt

import pytest

from medallion_spark import contracts as C
from medallion_spark.streaming import feed_ingest
from medallion_spark.streaming.feed_ingest import FEED_ROW_SCHEMA, MANIFEST_SCHEMA, FeedIngest

MONDAY = dt.date(2025, 1, 6)


class Feed:
    """Lands made-up lines and manifest rows for an ingest."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.ingest = FeedIngest(spark, f"{root}/landing", f"{root}/manifest", f"{root}/out")

    def land(self, *lines):
        rows = []
        for file_id, line_no, listing_id, day in lines:
            fields = {"listing_id": listing_id, "price_usd": "5", "listing_type": "Sale", "region": "r", "date_scraped": day}
            rows.append((file_id, line_no, *[fields.get(c) for c in C.LISTING_COLUMNS]))
        self.spark.createDataFrame(rows, FEED_ROW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/landing")

    def announce(self, file_id, header=C.FEED_HEADER):
        row = (file_id, "f", dt.datetime(2025, 1, 8), 1, header, 1, None)
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).write.mode("append").parquet(f"{self.root}/manifest")

    def lines(self):
        return sorted((r.file_id, r.line_no) for r in self.ingest.ingested().collect())

    def weeks(self):
        return {tuple(r) for r in self.ingest.weekly_counts().collect()}


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path))


def test_lines_delivered_again_in_a_later_file_count_once(feed):
    feed.announce(1)
    feed.land((1, 1, "a", "2025-01-07"), (1, 1, "a", "2025-01-07"), (1, 2, "b", "bad date"))
    feed.ingest.run_available()
    feed.land((1, 1, "a", "2025-01-07"), (1, 2, "b", "bad date"), (1, 3, "a", "2025-01-06"), (1, 4, "c", "2025-01-12"))
    feed.ingest.run_available()
    assert feed.lines() == [(1, 1), (1, 3), (1, 4)]
    assert feed.weeks() == {("r", MONDAY, 3, 2)}
    assert [r.raw_value for r in feed.ingest.quarantined().collect()] == ["bad date"]


def test_lines_wait_for_their_manifest_row(feed):
    feed.land((1, 1, "a", "2025-01-07"), (2, 1, "a", "2025-01-07"))
    feed.ingest.run_available()
    assert feed.lines() == [] and feed.ingest.waiting().count() == 2
    feed.announce(1)
    feed.ingest.run_available()
    assert feed.lines() == [(1, 1)] and feed.ingest.waiting().count() == 1
    feed.announce(2, header="wrong")
    feed.ingest.run_available()
    assert feed.lines() == [(1, 1)] and feed.ingest.waiting().count() == 0


def test_a_stop_at_any_step_loses_and_repeats_nothing(feed):
    stopped = []

    def stop_once(step):
        if step not in stopped:
            stopped.append(step)
            raise RuntimeError(step)

    feed.ingest.on_step = stop_once
    feed.announce(1)
    feed.land((1, 1, "a", "2025-01-07"), (1, 2, "b", "2025-01-14"))
    for _ in range(5):
        with pytest.raises(Exception):
            feed.ingest.run_available()
    feed.ingest.run_available()
    assert len(stopped) == 5 and feed.lines() == [(1, 1), (1, 2)]
    assert feed.weeks() == {("r", MONDAY, 1, 1), ("r", dt.date(2025, 1, 13), 1, 1)}


def test_a_replayed_batch_goes_on_after_its_finished_tables(feed, monkeypatch):
    written, stopped = [], []
    write = feed.ingest.store.write

    def watched(version, table, rows):
        written.append(table)
        return write(version, table, rows)

    def stop_once(step):
        if step not in stopped:
            stopped.append(step)
            raise RuntimeError(step)

    monkeypatch.setattr(feed.ingest.store, "write", watched)
    feed.ingest.on_step = stop_once
    feed.announce(1)
    feed.land((1, 1, "a", "2025-01-07"), (1, 2, "b", "bad date"))
    for _ in range(5):
        with pytest.raises(Exception):
            feed.ingest.run_available()
    feed.ingest.run_available()
    assert written == ["waiting", "quarantine", "typed", "weekly"]
    assert feed.lines() == [(1, 1)] and feed.weeks() == {("r", MONDAY, 1, 1)}


def test_a_half_written_table_is_left_alone(feed, monkeypatch):
    write = feed.ingest.store.write

    def broken(version, table, rows):
        write(version, table, rows)
        if table == "typed":
            raise RuntimeError("stopped before the last file")

    feed.announce(1)
    feed.land((1, 1, "a", "2025-01-07"), (1, 2, "b", "2025-01-14"))
    with monkeypatch.context() as patch:
        patch.setattr(feed.ingest.store, "write", broken)
        for _ in range(2):
            with pytest.raises(Exception):
                feed.ingest.run_available()
    feed.ingest.run_available()
    assert feed.lines() == [(1, 1), (1, 2)]
    assert feed.weeks() == {("r", MONDAY, 1, 1), ("r", dt.date(2025, 1, 13), 1, 1)}


def test_a_manifest_row_that_arrives_during_a_stop_counts(feed):
    def stop(step):
        if step == "batch0:typed":
            raise RuntimeError(step)

    feed.announce(1)
    feed.land((1, 1, "a", "2025-01-07"), (2, 1, "b", "2025-01-07"))
    feed.ingest.on_step = stop
    with pytest.raises(Exception):
        feed.ingest.run_available()
    feed.announce(2)
    steps = []
    feed.ingest.on_step = steps.append
    feed.ingest.run_available()
    assert feed.lines() == [(1, 1), (2, 1)] and feed.weeks() == {("r", MONDAY, 2, 2)}
    assert feed.ingest.waiting().count() == 0 and steps[-1] == "batch0:publish"


def test_earlier_batches_are_read_from_few_folders(feed, monkeypatch):
    monkeypatch.setattr(feed_ingest, "FOLD", 2)
    feed.announce(1)
    for n in range(4):
        feed.land((1, n, f"l{n}", "2025-01-07"), (1, 0, "l0", "2025-01-07"))
    feed.ingest.run_available()
    assert len(feed.ingest.ingested().inputFiles()) == 1
    assert feed.lines() == [(1, n) for n in range(4)]
    assert feed.weeks() == {("r", MONDAY, 4, 4)}


def test_a_batch_writes_its_typed_lines_after_the_small_tables(feed):
    """A batch that stops before them then repeats little."""
    steps = []
    feed.ingest.on_step = steps.append
    feed.announce(1)
    feed.land((1, 1, "a", "2025-01-07"))
    feed.ingest.run_available()
    assert steps == [f"batch0:{step}" for step in ("waiting", "quarantine", "typed", "weekly", "publish")]
