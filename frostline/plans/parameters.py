"""Validation of the report parameters users type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.text import normalise_parameter, normalise_parameter_text
from frostline.operators.scopes import SCOPES

# Elements a report run accepts; tmin and tmax are reachable through the job functions too.
REQUEST_ELEMENTS = ("snow", "tavg")
JOB_ELEMENTS = ("snow", "tavg", "tmin", "tmax")


def validate_parameters(element: str, scope: str, elements: tuple[str, ...] = JOB_ELEMENTS) -> tuple[str, str]:
    """Normalise a typed element and scope, or raise ``ValueError`` before any data is read."""
    if element is None or scope is None:
        raise ValueError("element and scope are required")
    e, s = normalise_parameter_text(element), normalise_parameter_text(scope)
    if e not in elements:
        raise ValueError(f"unknown element {element!r}; expected one of {', '.join(elements)}")
    if s not in SCOPES:
        raise ValueError(f"unknown scope {scope!r}; expected one of {', '.join(SCOPES)}")
    return e, s


def accepted(element: Column, scope: Column, out_path: Column) -> Column:
    ok = element.isin(*REQUEST_ELEMENTS) & scope.isin(*SCOPES) & out_path.isNotNull()
    return F.coalesce(ok, F.lit(False))


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Per request: normalised element and scope, and whether the run is accepted."""
    element = normalise_parameter(F.col("element"))
    scope = normalise_parameter(F.col("scope"))
    return requests.select(
        "request_id",
        element.alias("element"),
        scope.alias("scope"),
        accepted(element, scope, F.col("out_path")).alias("accepted"),
    )
