"""Data skew detection and skew-aware joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import get_shuffle_partitions
from wattlake.sources.scratch import (
    MaterializedFrame,
    FrameLike,
    as_dataframe,
    materialize,
)

MIN_SLICE_ROWS_CONF = "spark.wattlake.minSliceRows"
DEFAULT_SLICE_ROWS = 50_000

_SLICES_PER_TASK = 4
_SAMPLED_ROWS_PER_SLICE = 200
_MAX_IN_FILTER_IDS = 10_000


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a group is never split."""
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SkewProfile:
    """The grouping ``keys`` of a dataset and the hot keys that must be split across tasks.

    ``hot`` maps the hash of each hot key to the number of slices it needs, at ``slice_rows`` rows per slice. Use
    ``detect_skew`` to estimate this, or construct a profile directly when groups are known to be small.
    """

    keys: Sequence[str]
    hot: Mapping[int, int] = field(default_factory=dict)
    slice_rows: int = DEFAULT_SLICE_ROWS

    def key_hash(self) -> Column:
        """Return the hash of the key columns, as used in ``hot``."""
        return F.xxhash64(F.lit(0), *self.keys)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys if there are no hot keys, so later per-group operations need no further shuffle."""
        return df if self.hot else df.repartition(*self.keys)


def detect_skew(data: FrameLike, keys: Sequence[str]) -> SkewProfile:
    """Estimate from a sample which keys have more rows than the target slice size.

    The estimate only affects partitioning, never results. The slice size is at least a fixed fraction of the total row
    count, so the number of hot keys is bounded by the shuffle partition count rather than by the data volume.
    """
    df = as_dataframe(data)
    min_rows = min_slice_rows(df.sparkSession)
    unskewed = SkewProfile(keys)
    if isinstance(data, MaterializedFrame) and data.rows <= min_rows:
        return unskewed
    target_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / min_rows)
    counts = (
        df.select(unskewed.key_hash().alias("key"))
        .sample(fraction, seed=1)
        .rollup("key")
        .count()
    )
    top_counts = (
        counts.filter(F.col("count") > min_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(target_slices + 1)
        .collect()
    )
    estimated_sizes = {key: count / fraction for key, count in top_counts}
    slice_rows = max(min_rows, math.ceil(estimated_sizes.pop(None, 0) / target_slices))
    hot_keys = {
        key: math.ceil(size / slice_rows)
        for key, size in estimated_sizes.items()
        if size > slice_rows
    }
    return SkewProfile(keys, hot_keys, slice_rows)


def salted_join(
    data: FrameLike,
    lookup: DataFrame,
    skew_profile: SkewProfile,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to spread their rows across tasks.

    Lookup rows are replicated only for hot keys. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``, and
    ``where`` is an additional join condition.
    """
    df = as_dataframe(data)
    keys = list(skew_profile.keys)
    if skew_profile.hot:
        hashes_by_salt_count = defaultdict(list)
        for key, slices in skew_profile.hot.items():
            hashes_by_salt_count[1 << (slices - 1).bit_length()].append(key)
        salt_count = F.coalesce(
            *(
                F.when(skew_profile.key_hash().isin(hashes), n)
                for n, hashes in hashes_by_salt_count.items()
            ),
            F.lit(1),
        )
        # Include the source partition id in the salt so that even identical rows are spread across tasks.
        df = df.withColumn(
            "_salt",
            F.pmod(
                F.hash(F.spark_partition_id(), *_deterministic_columns(data)),
                salt_count,
            ),
        )
        lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        keys.append("_salt")
    if where is None:
        return df.join(lookup, keys, how).drop("_salt")
    aliases = {key: f"_sought_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return df.join(
        lookup.withColumnsRenamed(aliases), [*key_conditions, where], how
    ).drop("_salt", *aliases.values())


def _deterministic_columns(data: FrameLike) -> list[str]:
    """Return the columns that are safe to hash into a salt.

    A retried task must send every row to the same partition, and a recomputed floating-point sum may differ in its
    last bit, so floating-point columns are used only if the data is materialized.
    """
    excluded_types = (
        ("map<", "variant")
        if isinstance(data, MaterializedFrame)
        else ("map<", "variant", "double", "float")
    )
    return [
        name
        for name, dtype in as_dataframe(data).dtypes
        if not any(excluded in dtype for excluded in excluded_types)
    ]


def lookup_join(
    data: FrameLike, lookup: FrameLike, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    lookup = materialize(lookup)
    if lookup.is_small:
        return as_dataframe(data).join(lookup.for_join(), list(keys), how)
    return salted_join(data, lookup.frame, detect_skew(data, keys), how)


def filter_by_ids(
    df: DataFrame, target_ids: MaterializedFrame, column: str
) -> DataFrame:
    """Return the rows whose integer id in ``column`` appears in ``target_ids``.

    A short id list is applied as an ``IN`` filter, so the scan can skip row groups that contain none of the ids.
    """
    if not target_ids.is_small or target_ids.rows > _MAX_IN_FILTER_IDS:
        return lookup_join(
            df,
            target_ids.derive(target_ids.frame.select(column).distinct()),
            [column],
            "left_semi",
        )
    id_literals = {
        f"{value}L" for (value,) in target_ids.frame.select(column).dropna().collect()
    }
    return df.filter(
        f"{column} IN ({', '.join(sorted(id_literals))})" if id_literals else "false"
    )
