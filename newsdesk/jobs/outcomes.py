"""Per-month outcome reports returned by the ingest and conversion jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from newsdesk.operators.periods import outcome_counts
from newsdesk.scratch import materialize


class Outcomes(NamedTuple):
    """The `status` and `reason` for each feed and period, with success and failure counts."""

    rows: DataFrame
    succeeded: int
    failed: int


def save_outcomes(report: DataFrame) -> Outcomes:
    """Materialize a run's report so that later changes to the stores do not affect it."""
    snapshot = materialize(report)
    return Outcomes(snapshot, *outcome_counts(snapshot).first())
