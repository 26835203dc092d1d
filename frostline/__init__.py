"""frostline: climate reports over a daily weather-station archive, as Spark jobs.

The archive holds a fixed-width station catalog and monthly observation records
(one text line per station, year, month and element with 31 day slots). The
package turns those lines into typed DataFrames, selects stations by state or
by region, screens out missing and quality-flagged days, and rolls the rest up
into monthly and yearly snowfall and temperature series.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
column expressions, so Catalyst prunes columns, pushes filters into the scan and
keeps the per-line decoding inside whole-stage code generation.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
