"""Report request batches: validation, folder writing, existing folders and resuming after a stop."""

import os

from pyspark.sql import functions as F

from frostline.plans import parameters, request_batch
from frostline.sources import archive as tables
from tests import fixtures


def _requests(spark, folder, rows):
    spark.createDataFrame(
        rows, "request_id BIGINT, element STRING, scope STRING, out_path STRING, requested_at TIMESTAMP"
    ).write.mode("overwrite").parquet(os.path.join(folder, "report_requests.parquet"))


def _archive(spark, tmp_path, rows):
    folder = fixtures.write_archive(spark, str(tmp_path / "archive"))
    _requests(spark, folder, rows)
    return folder


def _part(folder):
    parts = [p for p in os.listdir(folder) if p.startswith("part-")]
    assert len(parts) == 1
    return open(os.path.join(folder, parts[0])).read().splitlines()


def test_parameter_normalisation(spark):
    typed = [(1, " SNOW\t", "Co\n"), (2, "tavg ", "fr"), (3, "s n o w", "co"), (4, None, "co"), (5, "TAVG", "ｃｏ"), (6, "snow \u2028", "co")]
    frame = spark.createDataFrame(typed, "request_id BIGINT, element STRING, scope STRING").withColumn(
        "out_path", F.lit("/x")
    )
    got = {r.request_id: (r.element, r.scope, r.accepted) for r in parameters.validate_report_requests(frame).collect()}
    assert got[1] == ("snow", "co", True)
    assert got[2] == ("tavg ", "fr", False)
    assert got[6] == ("snow \u2028", "co", False)
    assert got[3][2] is False and got[4] == (None, "co", False) and got[5][2] is False


def test_batch_writes_each_folder_once(spark, tmp_path):
    from datetime import datetime

    t = datetime(2025, 1, 1)
    rows = [
        (1, "snow", "co", "/runs/a", t),
        (2, " SNOW", "co", "/runs/a", datetime(2025, 1, 2)),
        (3, "tavg", "gp", "/runs/b", t),
        (4, "prcp", "co", "/runs/c", t),
        (5, "snow", "fc", None, t),
    ]
    folder = _archive(spark, tmp_path, rows)
    store = str(tmp_path / "store")
    batch = request_batch.run_requests(spark, folder, store)
    got = sorted(tuple(r) for r in batch.rows.collect())
    assert got == sorted(
        [(1, 2000, 13), (1, 2001, 89), (2, 2000, 13), (2, 2001, 89), (3, 2000, -1), (3, 2002, -9998)]
    )
    status = {r.request_id: r.status for r in batch.status.collect()}
    assert status == {1: "written", 2: "refused", 3: "written"}
    assert _part(os.path.join(store, "runs/a/snow/co")) == ["2000,13", "2001,89"]
    assert _part(os.path.join(store, "runs/b/tavg/gp")) == ["2000,-1", "2002,-9998"]


def test_existing_folder_is_left_alone(spark, tmp_path):
    from datetime import datetime

    folder = _archive(spark, tmp_path, [(1, "snow", "co", "/runs/a", datetime(2025, 1, 1))])
    store = tmp_path / "store"
    target = store / "runs" / "a" / "snow" / "co"
    target.mkdir(parents=True)
    (target / "mine.txt").write_text("keep")
    batch = request_batch.run_requests(spark, folder, str(store), resumable=True)
    assert {r.request_id: r.status for r in batch.status.collect()} == {1: "refused"}
    assert os.listdir(target) == ["mine.txt"]


def test_resume_finishes_a_stopped_batch(spark, tmp_path):
    from datetime import datetime

    t = datetime(2025, 1, 1)
    rows = [(1, "snow", "co", "/runs/a", t), (2, "tavg", "co", "/runs/a", t), (3, "snow", "gp", "/runs/a", t)]
    folder = _archive(spark, tmp_path, [rows[0], rows[2]])
    store = str(tmp_path / "store")
    request_batch.run_requests(spark, folder, store, resumable=True)
    ledger = request_batch.Ledger(spark, store)
    complete = os.path.join(store, "runs/a/snow/co")
    stamp = os.path.getmtime(complete)

    # The stopped batch had also claimed the tavg folder and staged half of it.
    unfinished = os.path.join(store, "runs/a/tavg/co")
    ledger.claim(unfinished)
    half = ledger.staging(unfinished).replace("file:", "") + "/_temporary/0"
    os.makedirs(half)
    open(os.path.join(half, "part-00000.txt"), "w").write("2000,")
    # It stopped after publishing the gp folder, before recording it.
    published = os.path.join(store, "runs/a/snow/gp")
    os.remove(ledger._marker(published, "done").replace("file:", ""))

    # Where a rename copies file by file, it can also leave part of a report.
    rows.append((4, "snow", "co", "/runs/partial", t))
    partial = os.path.join(store, "runs/partial/snow/co")
    ledger.claim(partial)
    os.makedirs(partial)
    open(os.path.join(partial, "part-00000.txt"), "w").write("2000,")

    _requests(spark, folder, rows)
    again = request_batch.run_requests(spark, folder, store, resumable=True)
    uninterrupted = request_batch.run_requests(spark, folder, str(tmp_path / "fresh"), resumable=True)
    assert sorted(tuple(r) for r in again.rows.collect()) == sorted(tuple(r) for r in uninterrupted.rows.collect())
    assert {r.request_id: r.status for r in again.status.collect()} == {1: "kept", 2: "written", 3: "kept", 4: "written"}
    assert _part(partial) == ["2000,13", "2001,89"]
    assert os.path.getmtime(complete) == stamp
    assert _part(unfinished) == ["2000,-4", "2001,133", "2002,-9998"]
    assert _part(published) == ["2000,43", "2001,8"]
    assert ledger.completed(unfinished) and ledger.completed(published)


def test_argument_and_column_normalisation_agree(spark):
    from frostline.functions.text import normalise_parameter, normalise_parameter_text
    from frostline.sources import archive as tables
    from tests.conftest import archive

    for folder in ("sf0.001", "odd"):
        requests = tables.read_report_requests(spark, archive(folder))
        rows = requests.select(
            "element", "scope", normalise_parameter(F.col("element")).alias("e"), normalise_parameter(F.col("scope")).alias("s")
        ).collect()
        for r in rows:
            for raw, normalised in ((r.element, r.e), (r.scope, r.s)):
                assert (None if raw is None else normalise_parameter_text(raw)) == normalised
