"""Daily table partitioning, so that an update reads and writes only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.times import utc_date


@dataclass(frozen=True)
class DailyPartitioning:
    """Partitions by the UTC date of a timestamp column. Nulls and dates outside ``years`` share one partition."""

    column: str
    years: tuple[int, int] = (2001, 2099)

    def label(self) -> Column:
        """Return an expression for each row's partition value."""
        day = utc_date(F.col(self.column))
        return F.when(F.year(day).between(*self.years), day.cast("string")).otherwise(
            "other"
        )

    def labels_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result size is bounded by ``years``."""
        return {
            partition for (partition,) in df.select(self.label()).distinct().collect()
        }
