"""Request validation. Invalid requests get an error code and message and never fail the job."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.text import case_when

OUTCOME_COLUMNS = ("outcome", "error_code", "error_message")
_OUTCOME_SCHEMA = "struct<outcome: string, error_code: int, error_message: string>"


class Refusal(NamedTuple):
    """A validation rule that rejects a request when ``applies`` is true."""

    applies: Column
    outcome: Column | str
    code: Column | int | None
    message: Column | str

    def only_if(self, condition: Column) -> "Refusal":
        """Restrict this rule to rows matching ``condition``, for tables of mixed request types."""
        return self._replace(applies=condition & self.applies)


def with_violated_constraint(
    rejected_df: DataFrame, constraints: Mapping[str, str]
) -> DataFrame:
    """Add the table constraint each rejected request would have violated, looked up by outcome."""
    return rejected_df.withColumn(
        "broken_constraint", case_when(F.col("outcome"), constraints)
    )


def with_validation_outcome(
    requests_df: DataFrame, rules: Sequence[Refusal], default_outcome: Column | str
) -> DataFrame:
    """Add the outcome columns from the first matching rule, falling back to ``default_outcome``."""

    def build_outcome(*fields: Column | str | int | None) -> Column:
        return F.struct(*map(F.lit, fields)).cast(_OUTCOME_SCHEMA)

    rejections = [
        F.when(condition, build_outcome(*fields)) for condition, *fields in rules
    ]
    validated_df = requests_df.withColumn(
        "_verdict", F.coalesce(*rejections, build_outcome(default_outcome, None, None))
    )
    return (
        validated_df.drop(*OUTCOME_COLUMNS).select("*", "_verdict.*").drop("_verdict")
    )
