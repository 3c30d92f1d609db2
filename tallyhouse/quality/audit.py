"""Write-audit-publish: publish a new daily fact table only if it passes every quality check."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.quality.fact_gate import RECENT_DAYS, column_checks
from tallyhouse.quality.verdicts import Verdict
from tallyhouse.scratch import materialize
from tallyhouse.sources.warehouse import Table


def audit_and_publish(
    fact: Table, candidate_df: DataFrame, today: date, max_age_days: int = RECENT_DAYS
) -> Verdict:
    """Audit ``candidate_df``, overwrite ``fact`` with it if all checks pass, and return the verdict.

    On failure, ``fact`` is unchanged and a :class:`QualityError` is raised with every failed check and the
    verdict. The candidate is staged first, so the published rows are exactly the rows that were validated.
    """
    staged_df = materialize(candidate_df)
    verdict = Verdict.of_results(
        f"audit of {fact.relation.name}", column_checks(staged_df, today, max_age_days)
    )
    verdict.raise_on_failure()
    fact.replace(staged_df)
    return verdict
