"""The published refresh, and the CSV file of calls."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlens import jobs
from gridlens.plans import incident_file, quality, refresh
from gridlens.plans.reliability import open_incident_peaks
from gridlens.sources.tables import SourceFolder

from . import frames
from .conftest import data_dir


def test_refresh_publishes_only_sound_tables(spark, tmp_path, monkeypatch):
    source, root = SourceFolder(data_dir("odd")), str(tmp_path / "warehouse")
    report = {(r.report, r.item, r.measure): r.value for r in refresh.full_refresh(spark, source, root).collect()}
    for r in jobs.load_audit(spark, source.root).collect():
        assert report["load_audit", f"{r.source} {r.file_year}", "rows_kept"] == r.rows_kept
    for r in jobs.table_counts(spark, source.root).collect():
        assert report["table_counts", r.table_name, "row_count"] == r.row_count
    assert report["check_constraints", "all", "violations"] == 0

    published = refresh.current_release(spark, root)
    incidents = spark.read.parquet(published.model("incident")).count()
    assert incidents == report["table_counts", "incident", "row_count"]

    broken = spark.createDataFrame([("incident.unique.incident_key", 2)], "rule string, violations long")
    monkeypatch.setattr(quality, "check_constraints", lambda *_: broken)
    with pytest.raises(refresh.BrokenConstraints, match="incident_key: 2"):
        refresh.full_refresh(spark, source, root)
    assert refresh.current_release(spark, root) == published
    assert spark.read.parquet(published.model("incident")).count() == incidents


def test_incident_file_keeps_every_text(spark, tmp_path):
    # Invented texts with the characters that a CSV file has to protect.
    texts = ['a,b;c', 'say "so"', '"', 'back\\slash\\', 'two\nlines', 'dos\r\nlines', 'cr\ronly', '  blanks ', ' ', '#note',
             'São José', '\\"', '', None, "\t"]
    start = frames.ts("2021-03-01T10:00:00.123456")
    rows = [{"incident_no": f"{i:04}", "cause_text": t, "channel": t, "started_at": start,
             "ended_at": frames.ts("2021-03-01T09:59:00.123456"), "prep_min": 1.25} for i, t in enumerate(texts)]
    path = str(tmp_path / "calls")
    incident_file.write_incident_file(frames.staged_calls(spark, rows + [{"incident_no": "0099"}]), path)
    back = {r.incident_no: r for r in incident_file.read_incident_file(spark, path).collect()}
    assert len(back) == len(texts) + 1
    for i, t in enumerate(texts):
        r = back[f"{i:04}"]
        assert (r.cause_text, r.channel) == (t or None, t or None)
        assert (r.started_at, r.duration_min, r.month) == (start, -1.0, "2021-03")
    assert back["0099"].duration_min is None and back["0099"].month is None


def test_open_incidents_are_cut_at_midnight(spark):
    def call(no, start, end):
        return {"incident_no": no, "started_at": frames.ts(start), "ended_at": frames.ts(end)}

    m = frames.model(spark, [
        call("1", "2021-05-01T08:00", "2021-05-01T10:00"), call("2", "2021-05-01T09:00", "2021-05-01T11:00"),
        call("3", "2021-05-01T10:00", "2021-05-01T12:00"), call("4", "2021-05-02T23:00", "2021-05-04T00:00"),
        call("5", "2021-05-01T09:00", "2021-05-01T09:00")], [])
    got = [tuple(r)[1:] for r in open_incident_peaks(m).withColumn("day", F.col("day").cast("string")).orderBy("day")
           .collect()]
    assert got == [("2021-05-01", 2, frames.ts("2021-05-01T09:00"), 6.0),
                   ("2021-05-02", 1, frames.ts("2021-05-02T23:00"), 1.0),
                   ("2021-05-03", 1, frames.ts("2021-05-03T00:00"), 24.0)]
