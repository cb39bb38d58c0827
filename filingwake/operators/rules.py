"""Not-null, maximum-length and unique-key validation rules for a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count_if,
    inline,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)


@dataclass(frozen=True)
class ValidationRules:
    """A table's unique key, non-nullable columns and maximum column lengths in code points."""

    key: Sequence[str]
    required: Sequence[str]
    max_lengths: Mapping[str, int]

    def broken(self) -> Column:
        """Return a column listing row-level violations, e.g. "not_null:cik, max_length:address", or null if none."""
        violations = [
            when(condition, f"{rule}:{column}")
            for (rule, column), condition in self._row_tests().items()
        ]
        return nullif(concat_ws(", ", *violations), lit(""))

    def count_violations(self, df: DataFrame) -> DataFrame:
        """Count violations in one pass, returning rule, column_name and violations for each violated rule.

        The unique rule counts the rows beyond the first per key; keys containing a null never count as duplicates.
        """
        is_key_complete = coalesce(
            *[when(isnull(column), False) for column in self.key], lit(True)
        )
        counts = {
            rule_id: count_if(condition)
            for rule_id, condition in self._row_tests().items()
        }
        counts["unique", "key"] = when(is_key_complete, F.count("*") - 1)
        per_key = df.groupBy(*self.key).agg(
            *[count.alias("_".join(rule_id)) for rule_id, count in counts.items()]
        )
        totals = [
            struct(
                lit(rule).alias("rule"),
                lit(column).alias("column_name"),
                F.sum(f"{rule}_{column}").alias("violations"),
            )
            for rule, column in counts
        ]
        return (
            per_key.agg(array(*totals).alias("totals"))
            .select(inline("totals"))
            .where("violations > 0")
        )

    def _row_tests(self) -> dict[tuple[str, str], Column]:
        return {
            **{("not_null", column): isnull(column) for column in self.required},
            **{
                ("max_length", column): length(column) > limit
                for column, limit in self.max_lengths.items()
            },
        }
