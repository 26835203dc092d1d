"""DuckDB statements stating what each job returns, used to check the Spark jobs.

Each ``<job>.sql`` file is one query over views named after the archive's
tables (``dly_lines``, ``station_lines``, ``report_requests``). It may use the
shared views of ``records.sql``: ``records`` (well-formed lines with typed
header), ``record_days`` (one row per record and day) and ``catalog`` (parsed
station lines). They decode the fixed-width fields with DuckDB's own string
functions and unnest days, independently of the Spark code.
"""

from __future__ import annotations

from importlib import resources

SHARED = "records"
# Jobs whose statement gives the exact value while the job returns an estimate or a
# floating-point fit; they are compared within a tolerance, not listed as exact.
APPROXIMATE = frozenset({
    "approx_stations_per_year", "approx_median_monthly_snowfall", "warming_trend_by_scope", "snow_temperature_relation_by_scope",
    "temperature_grid", "homogenised_temperature",
})


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The full statement for job ``name``: shared views, then the job's own query."""
    return _read(SHARED).rstrip().rstrip(",") + "\n" + _read(name)


def statements(exact_only: bool = True) -> dict[str, str]:
    """Statements by job name; by default only those that state a job's exact result."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != f"{SHARED}.sql"
    )
    return {n: statement(n) for n in names if not (exact_only and n in APPROXIMATE)}
