"""A batch of user report requests: validate, compute every requested report in one pass, write each folder.

Requests are checked first, from the request table alone, so a batch with no
valid request reads no observation data. The distinct (element, region) pairs
asked for are computed together in one pass over the lines and stored in the
shared folder. Each accepted request then gets its report's rows; each
requested folder ``<store>/<out_path>/<element>/<scope>`` is written once. A
folder that already exists is left untouched and its request is recorded as
refused.

Each report is written in full into a staging folder under ``<store>/_ledger``
and then renamed into place. The ledger records, per folder, that the batch claimed it (before
staging) and that it published it. With ``resumable=True`` a restarted batch
reads the ledger of the stopped one before any data: published folders are kept
and their reports read back, so only what is missing is computed. A claimed
folder that was not recorded as published is compared with its report; if it is
incomplete, as a stop can leave it where a rename copies file by file, it is
moved aside into the ledger and published afresh. Folders the batch did not
create are never touched, and nothing is deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline import session
from frostline.functions.text import strip_blanks
from frostline.operators import reports, scopes
from frostline.plans.report_job import run_regional_means
from frostline.plans.parameters import validate_report_requests
from frostline.sources import archive, report_files
from frostline.sources.stations import parse_stations

WRITTEN, KEPT, REFUSED = "written", "kept", "refused"
STATUS_SCHEMA = "request_id BIGINT, folder STRING, status STRING"


@dataclass
class RequestBatch:
    rows: DataFrame
    status: DataFrame
    store: str


def resolve_folder(store: str, out_path: str, element: str, scope: str) -> str:
    """The report folder of a request, inside the report store."""
    return report_files.report_folder(f"{store.rstrip('/')}/{out_path.strip('/')}", element, scope)


def _ledger_key(folder: str) -> str:
    return hashlib.sha1(folder.encode("utf-8")).hexdigest()


class Ledger:
    """Claim and completion markers for report folders written by a resumable batch."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.root = f"{store.rstrip('/')}/_ledger"

    def _marker(self, folder: str, kind: str) -> str:
        return f"{self.root}/{_ledger_key(folder)}.{kind}"

    def claimed(self, folder: str) -> bool:
        return session.path_exists(self.spark, self._marker(folder, "claimed"))

    def completed(self, folder: str) -> bool:
        return session.path_exists(self.spark, self._marker(folder, "done"))

    def claim(self, folder: str) -> None:
        session.write_marker(self.spark, self._marker(folder, "claimed"), folder)

    def complete(self, folder: str) -> None:
        if not self.completed(folder):
            session.write_marker(self.spark, self._marker(folder, "done"), folder)

    def incomplete(self, folder: str) -> str:
        return f"{self.root}/incomplete/{_ledger_key(folder)}-{uuid.uuid4().hex}"

    def staging(self, folder: str) -> str:
        return f"{self.root}/staging/{_ledger_key(folder)}-{uuid.uuid4().hex}"


def _accepted_requests(spark: SparkSession, archive_dir: str) -> DataFrame:
    requests = archive.read_report_requests(spark, archive_dir)
    checked = validate_report_requests(requests)
    return (
        checked.join(requests.select("request_id", "out_path", "requested_at"), "request_id")
        .where(F.col("accepted"))
        .select("request_id", "element", "scope", strip_blanks(F.col("out_path")).alias("out_path"), "requested_at")
    )


def compute_reports(spark: SparkSession, archive_dir: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """``element, scope, year, value`` for the requested pairs, in one pass that also quarantines bad input lines."""
    lines = archive.read_dly_lines(spark, archive_dir)
    stations = parse_stations(archive.read_station_lines(spark, archive_dir).select("line"))
    wanted_scopes = tuple(sorted({s for _, s in pairs}))
    codes = tuple(sorted({reports.element_code(e) for e, _ in pairs}))
    members = scopes.station_scope_membership(stations, wanted_scopes)
    run = run_regional_means(spark, lines, members, "scope", elements=codes)
    wanted = spark.createDataFrame(pairs, "element STRING, scope STRING")
    return run.means.select(F.lower("element").alias("element"), "scope", "year", "value").join(
        F.broadcast(wanted), ["element", "scope"]
    )


def _same_report(spark: SparkSession, folder: str, report: DataFrame) -> bool:
    """Whether a folder holds exactly the report's lines; a report has one row per year."""
    written = sorted(row.value for row in spark.read.text(folder).collect())
    return written == sorted(f"{row.year},{row.value}" for row in report.collect())


def run_requests(
    spark: SparkSession, archive_dir: str, store: str, resumable: bool = False, parallel_writes: int = 8,
    stop_after: int | None = None,
) -> RequestBatch:
    """Run the accepted requests of the archive folder; ``stop_after`` ends the batch after so many new folders."""
    accepted = _accepted_requests(spark, archive_dir)
    targets = accepted.orderBy("requested_at", "request_id").collect()
    ledger = Ledger(spark, store)
    status: list[tuple[int, str, str]] = []
    pending: dict[str, tuple[str, str]] = {}
    kept: dict[tuple[str, str], str] = {}
    seen: set[str] = set()
    for t in targets:
        folder, pair = resolve_folder(store, t.out_path, t.element, t.scope), (t.element, t.scope)
        exists = session.path_exists(spark, folder)
        if folder in seen:
            outcome = REFUSED
        elif resumable and exists and ledger.completed(folder):
            outcome, kept[pair] = KEPT, folder
        elif exists and not (resumable and ledger.claimed(folder)):
            outcome = REFUSED
        else:
            outcome, pending[folder] = WRITTEN, pair
        seen.add(folder)
        status.append((t.request_id, folder, outcome))

    stored = spark.createDataFrame([], "element STRING, scope STRING, year INT, value BIGINT")
    missing = sorted({(t.element, t.scope) for t in targets} - set(kept))
    if missing:
        stored = compute_reports(spark, archive_dir, missing)
    for (element, scope), folder in kept.items():
        report = report_files.read_report(spark, folder)
        stored = stored.unionByName(report.select(F.lit(element).alias("element"), F.lit(scope).alias("scope"), "year", "value"))

    def write(item) -> str | None:
        """Publish one folder; returns it when it turns out complete already."""
        folder, (element, scope) = item
        report = stored.where((F.col("element") == element) & (F.col("scope") == scope)).select("year", "value")
        if not ledger.claimed(folder):
            ledger.claim(folder)
        elif session.path_exists(spark, folder):
            if _same_report(spark, folder, report):
                ledger.complete(folder)
                return folder
            session.publish(spark, folder, ledger.incomplete(folder))
        staged = ledger.staging(folder)
        report_files.write_report_lines(report, staged)
        if not session.publish(spark, staged, folder):
            raise FileExistsError(f"report folder appeared while the batch ran: {folder}")
        ledger.complete(folder)
        return None

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        complete = set(pool.map(write, list(pending.items())[:stop_after]))
    status = [(request, folder, KEPT if outcome == WRITTEN and folder in complete else outcome) for request, folder, outcome in status]
    status_path = session.new_work_folder(spark, "request-status")
    spark.createDataFrame(status, STATUS_SCHEMA).write.parquet(status_path)
    rows = accepted.select("request_id", "element", "scope").join(stored, ["element", "scope"]).select(
        "request_id", "year", "value"
    )
    return RequestBatch(rows=rows, status=spark.read.parquet(status_path), store=store)
