"""Line parsing checked against a plain-Python reading of the same lines."""

import gzip
import json
import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scholarlake.plans import lines as P


def _is_int(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def _python_records(line):
    """(status, record) pairs of one line by the stated rules."""
    if line.strip(" \t\r\n") == "":
        return []
    try:
        value = json.loads(line)
    except ValueError:
        return [("malformed", {})]
    if isinstance(value, dict):
        objs = [value]
    elif isinstance(value, list) and all(isinstance(v, dict) for v in value):
        objs = value
    else:
        return [("not_an_object", {})]
    out = []
    for o in objs:
        bad = not (_is_int(o.get("publication_year")) and _is_int(o.get("cited_by_count")))
        rec = dict(o)
        for k in ("publication_year", "cited_by_count"):
            if not _is_int(o.get(k)):
                rec[k] = None
        out.append(("type_mismatch" if bad else "ok", rec))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def lines_pdf(request, data_dir):
    return pd.read_parquet(f"{data_dir}/{request.param}/work_lines.parquet"), request.param


def test_parse_work_lines_matches_python(spark, data_dir, lines_pdf):
    pdf, sf = lines_pdf
    want = Counter()
    for row in pdf.itertuples():
        for status, rec in _python_records(row.line):
            want[(row.path, row.line_no, rec.get("id"), rec.get("publication_year"),
                  rec.get("cited_by_count"), status != "ok")] += 1
    got = Counter(
        (r.path, r.line_no, r.id, r.publication_year, r.cited_by_count, r.is_corrupt)
        for r in P.parse_work_lines.run(spark, f"{data_dir}/{sf}").collect())
    assert got == want


def test_corrupt_line_counts_matches_python(spark, data_dir, lines_pdf):
    pdf, sf = lines_pdf
    want = {}
    for row in pdf.itertuples():
        recs = _python_records(row.line)
        lines, records, corrupt = want.get(row.path, (0, 0, 0))
        want[row.path] = (lines + 1, records + len(recs),
                          corrupt + sum(1 for s, _ in recs if s != "ok"))
    got = {r.path: (r.lines, r.records, r.corrupt_records)
           for r in P.corrupt_line_counts.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == want


def test_quarantine_matches_python(spark, data_dir, lines_pdf):
    pdf, sf = lines_pdf
    want = {}
    for row in pdf.itertuples():
        recs = _python_records(row.line)
        if not recs:
            want[(row.path, row.line_no)] = "blank"
        elif any(s != "ok" for s, _ in recs):
            want[(row.path, row.line_no)] = next(s for s, _ in recs if s != "ok")
    got = {(r.path, r.line_no): r.reason
           for r in P.quarantine_bad_lines.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == want


def test_schema_drift_matches_python(spark, data_dir, lines_pdf):
    pdf, sf = lines_pdf
    want = Counter()
    for row in pdf.itertuples():
        try:
            value = json.loads(row.line)
        except ValueError:
            continue
        objs = [value] if isinstance(value, dict) else (
            value if isinstance(value, list) and all(isinstance(v, dict) for v in value) else [])
        folder = row.path.rsplit("/", 1)[0]
        for o in objs:
            for key in o:
                want[(folder, key)] += 1
    got = {(r.folder, r.field): r.records
           for r in P.schema_drift_by_folder.run(spark, f"{data_dir}/{sf}").collect()}
    assert got == dict(want)


def test_edge_lines(spark):
    # made-up lines covering every record shape
    rows = [("f/a/x.gz", i + 1, t) for i, t in enumerate([
        '{"id":"W1","publication_year":2020}', "", "   \t", "42", "null", "{}",
        '[{"id":"W2"},{"id":"W3","publication_year":2021}]',
        '{"id":"W4","publication_year":"oops","title":"keep"}', '{"id":"W5","title":',
        "[1,2]", "[]", '[{"id":"W9"}, 3]'])]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    got = sorted((r.line_no, r.id, r.title, r.is_corrupt)
                 for r in P.parse_work_lines(df).collect())
    assert got == [(1, "W1", None, False), (4, None, None, True), (5, None, None, True),
                   (6, None, None, False), (7, "W2", None, False), (7, "W3", None, False),
                   (8, "W4", "keep", True), (9, None, None, True), (10, None, None, True),
                   (12, None, None, True)]
    reasons = {r.line_no: r.reason for r in P.quarantine_bad_lines(df).collect()}
    assert reasons == {2: "blank", 3: "blank", 4: "not_an_object", 5: "not_an_object",
                       8: "type_mismatch", 9: "malformed", 10: "not_an_object",
                       12: "not_an_object"}


# Deliberately malformed lines, made up for the test, and the clean and malformed records of each.
STRICT_LINES = [
    ('{"id":"W1"}', 1, 0),
    ('{"id":"W2"} trailing text', 0, 1),
    ("{'id':'W3'}", 0, 1),
    ('{"id":"W4"}{"id":"W5"}', 0, 1),
    ('[{"id":"W6"},{"id":"W7"}]', 2, 0),
    ('[{"id":"W8"},3]', 0, 1),
    ('["{}"]', 0, 1),
    ('{"id":"W10"}]', 0, 1),
    ('{"id":"W11"}] more', 0, 1),
    ('{"id":"W12"},{"id":"W13"}', 0, 1),
    ('{"id":"W14"}, "end of line"', 0, 1),
    ('[{"id":"W15"}]]', 0, 1),
    ('[[{"id":"W16"}]]', 0, 1),
]


def test_files_and_line_tables_share_one_record_rule(spark, scratch):
    from scholarlake.model import CORRUPT_COLUMN, works_core_schema
    from scholarlake.sources.jsonl import scan_jsonl_gz

    lines = spark.createDataFrame([("p", n, line) for n, (line, _, _) in enumerate(STRICT_LINES)],
                                  "path string, line_no long, line string")
    bad = {r["line_no"] for r in P.quarantine_bad_lines(lines).collect()}
    assert bad == {n for n, (_, _, malformed) in enumerate(STRICT_LINES) if malformed}
    counts = P.corrupt_line_counts(lines).first()
    assert (counts["records"], counts["corrupt_records"]) == tuple(
        sum(x) for x in zip(*((clean + bad, bad) for _, clean, bad in STRICT_LINES)))
    assert [r["path"] for r in P.infer_works_schema(lines).collect()] == ["id"]
    for n, (line, clean, malformed) in enumerate(STRICT_LINES):
        os.makedirs(f"{scratch}/{n}/day")
        with gzip.open(f"{scratch}/{n}/day/part.gz", "wt") as file:
            file.write(line + "\n")
        rows = scan_jsonl_gz(spark, f"{scratch}/{n}", works_core_schema()).collect()
        bad = [r for r in rows if r[CORRUPT_COLUMN] is not None]
        assert (len(rows) - len(bad), len(bad)) == (clean, malformed), line
        table = spark.createDataFrame([("p", 1, line)], "path string, line_no long, line string")
        status = [r["status"] for r in P.works_records(table).collect()]
        assert (status.count("ok"), len(status) - status.count("ok")) == (clean, malformed), line


def test_merge_keeps_fields_that_only_new_records_carry(spark):
    from scholarlake.plans.snapshots import merge_by_id

    works = spark.createDataFrame([("W1", "Old", 3, "2026-01-01")],
                                  "id string, title string, cited_by_count long, updated_date string")
    works = works.withColumn("publication_year", F.lit(2020))
    table = spark.createDataFrame(
        [("p", 1, '{"id":"W1","title":"New","updated_date":"2026-02-01","note":"kept"}')],
        "path string, line_no long, line string").withColumn("arrived_at", F.current_timestamp())
    assert [(r["title"], r["note"]) for r in merge_by_id(works, table).collect()] == [("New", "kept")]


def test_one_bad_line_does_not_stop_a_conversion(spark, scratch):
    from scholarlake.jobs.convert import convert_works
    from scholarlake.streaming import works_feed

    os.makedirs(f"{scratch}/works/day")
    with gzip.open(f"{scratch}/works/day/part.gz", "wt") as file:
        file.write("\n".join(line for line, _, _ in STRICT_LINES))
    want = (sum(clean + bad for _, clean, bad in STRICT_LINES), sum(bad for _, _, bad in STRICT_LINES))
    report = convert_works(spark, f"{scratch}/works", f"{scratch}/out")
    assert (report.records, report.corrupt_records) == want
    works_feed.convert_works_stream(spark, f"{scratch}/works", f"{scratch}/stream",
                                    f"{scratch}/checkpoint").awaitTermination()
    streamed = works_feed.stream_counts(spark, f"{scratch}/stream").first()
    assert (streamed["records"], streamed["corrupt_records"]) == want


def test_a_filter_on_fields_does_not_parse_records_again(spark):
    lines = spark.createDataFrame([('{"id":"W1","updated_date":"2026-12-01"}',)], "line string")
    plan = P.clean_works_records(lines).where("updated_date > '2026'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(id,") == 1
