"""The three works streams over small gzip files written here, in two landing waves."""

import gzip
import os

from scholarlake.streaming import works_feed
from scholarlake.streaming.works_feed import StreamRun

# Lines made up for the test. Wave 1: a work, a wrong-typed year, a cut-off line.
# Wave 2 (an older folder landing late): an older and a newer version of W1, and a new work.
WAVE_1 = {
    "updated_date=2026-12-10/part-0.gz": [
        '{"id":"W1","title":"First","publication_year":2020,"cited_by_count":5,'
        '"updated_date":"2026-12-10T08:00:00"}',
        '{"id":"W2","title":"Bad year","publication_year":"oops","updated_date":"2026-12-10"}',
        '{"id":"W3","title":',
        "",
    ],
}
WAVE_2 = {
    "updated_date=2026-12-01/part-0.gz": [
        '{"id":"W1","title":"Old","publication_year":2020,"cited_by_count":9,'
        '"updated_date":"2026-12-01"}',
    ],
    "updated_date=2026-12-12/part-0.gz": [
        '[{"id":"W1","title":"Newest","publication_year":2020,"cited_by_count":6,'
        '"updated_date":"2026-12-12T09:30:00"},'
        '{"id":"W4","title":"Fresh","publication_year":2026,"updated_date":"2026-12-12"}]',
    ],
}


def _land(root, files, stamp):
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (stamp, stamp))


def _two_waves(tmp_path, start):
    source = str(tmp_path / "works")
    out = str(tmp_path / "out")
    run = StreamRun(max_files_per_trigger=1)
    _land(source, WAVE_1, 1_790_000_000)
    start(source, out, run).awaitTermination()
    # the second wave is stamped two weeks earlier, as a folder that landed late
    _land(source, WAVE_2, 1_790_000_000 - 14 * 86400)
    start(source, out, run).awaitTermination()
    return out


def test_convert_stream_counts_and_rows(spark, tmp_path):
    out = _two_waves(tmp_path, lambda s, o, r: works_feed.convert_works_stream(
        spark, s, f"{o}/t", f"{o}/c", run=r))
    counts = works_feed.stream_counts(spark, f"{out}/t").first()
    assert (counts["records"], counts["corrupt_records"]) == (6, 2)
    rows = works_feed.read_streamed_works(spark, f"{out}/t")
    assert "ingest_batch" not in rows.columns
    got = sorted((r["id"] or "", r["publication_year"] or 0)
                 for r in rows.select("id", "publication_year").collect())
    assert got == [("", 0), ("W1", 2020), ("W1", 2020), ("W1", 2020), ("W2", 0), ("W4", 2026)]


def test_updates_per_day_counts_late_files(spark, tmp_path):
    out = _two_waves(tmp_path, lambda s, o, r: works_feed.updates_per_day_stream(
        spark, s, f"{o}/r", f"{o}/c", run=r))
    got = sorted((str(r["day"]), r["records"]) for r in spark.read.parquet(f"{out}/r").collect())
    # W2 (wrong-typed year) and the cut-off line are not well-formed
    assert got == [("2026-12-01", 1), ("2026-12-10", 1), ("2026-12-12", 2)]


def test_latest_state_survives_a_write_that_died(spark, tmp_path):
    def start(source, out, run):
        # what an attempt at the next batch left behind when it died midway; made up for the test
        left = f"{out}/t/ingest_batch=1"
        if os.path.exists(f"{out}/t"):
            spark.createDataFrame([("W9", "Half", 1, 1, "2030-01-01")],
                                  "id string, title string, publication_year int, "
                                  "cited_by_count long, updated_date string").write.parquet(left)
        return works_feed.latest_work_state_stream(spark, source, f"{out}/t", f"{out}/c", run=run)

    out = _two_waves(tmp_path, start)
    got = sorted((r["id"], r["title"]) for r in works_feed.read_latest_state(spark, f"{out}/t").collect())
    assert got == [("W1", "Newest"), ("W4", "Fresh")]


def test_latest_state_keeps_newest_version(spark, tmp_path):
    out = _two_waves(tmp_path, lambda s, o, r: works_feed.latest_work_state_stream(
        spark, s, f"{o}/t", f"{o}/c", run=r))
    got = sorted(tuple(r) for r in works_feed.read_latest_state(spark, f"{out}/t").collect())
    assert got == [("W1", "Newest", 2020, 6, "2026-12-12T09:30:00"),
                   ("W4", "Fresh", 2026, None, "2026-12-12")]


def test_milestones_are_reported_once_across_restarts(spark, tmp_path):
    # Updates made up for the test: W1 rises twice, W2 is above a milestone already, W3 is new.
    works = spark.createDataFrame([("W1", 5), ("W1", 7), ("W2", 150), ("W4", None)], "id string, cited_by_count long")
    counts = [[("W1", 11), ("W1", 90), ("W3", 10)], [("W1", 2000), ("W2", 160), ("W3", 11)], [("W1", 12), ("W2", 1001), ("W4", 101)]]
    source, run = str(tmp_path / "works"), StreamRun(max_files_per_trigger=1)
    for wave in ((0, 1), (2,)):
        for n in wave:
            _land(source, {f"day/part-{n}.gz": [f'{{"id":"{w}","cited_by_count":{c}}}' for w, c in counts[n]]}, 1_790_000_000 + n)
        works_feed.citation_milestones_stream(
            spark, works, source, f"{tmp_path}/out", f"{tmp_path}/state", run=run).awaitTermination()
    rows = works_feed.read_milestones(spark, f"{tmp_path}/out").collect()
    first = min(r["passed_at"] for r in rows)
    assert sorted((r["work_id"], r["milestone"], (r["passed_at"] - first).seconds) for r in rows) == [
        ("W1", 10, 0), ("W1", 100, 1), ("W1", 1000, 1), ("W2", 1000, 2), ("W3", 10, 1), ("W4", 10, 2), ("W4", 100, 2)]


def test_small_files_share_a_batch(spark, tmp_path):
    source, out = str(tmp_path / "works"), str(tmp_path / "out")
    line = '{"id":"W%d","title":"Made up for the test","publication_year":2020,"updated_date":"2026-12-01"}'
    _land(source, {f"updated_date=2026-12-01/part-{i}.gz": [line % i] for i in range(20)}, 1_790_000_000)
    works_feed.latest_work_state_stream(spark, source, f"{out}/t", f"{out}/c").awaitTermination()
    assert works_feed.read_latest_state(spark, f"{out}/t").count() == 20
    rows = spark.read.parquet(f"{out}/t")
    assert rows.select("ingest_batch").distinct().count() == 1
