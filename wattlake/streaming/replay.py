"""Replay stored rows through a streaming job in arrival order, for backfills and test runs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattlake.session import get_parallelism, get_shuffle_partitions
from wattlake.sources import files
from wattlake.sources.scratch import new_scratch_path
from wattlake.streaming.runner import StreamRunner, await_all

StreamJob = Callable[..., Sequence[StreamingQuery]]
"""Takes one streaming DataFrame per source, followed by a ``StreamRunner``, and returns the queries it started."""

_MIN_FILE_ROWS = 5_000
_MIN_STATE_ROWS = 25_000


def replay(
    data: DataFrame | Sequence[DataFrame],
    order: str,
    job: StreamJob,
    num_batches: int = 3,
) -> None:
    """Replay one or more sources through a streaming job, batched by consecutive ranges of the ``order`` column.

    ``order`` must be a numeric or timestamp column; rows where it is null go into the last batch. For each batch the
    job starts, processes the available data and stops, so every batch after the first resumes from a checkpoint.
    """
    sources = [data] if isinstance(data, DataFrame) else data
    spark = sources[0].sparkSession
    root = new_scratch_path(spark, "replay")
    sources_by_path = {
        f"{root}/source-{index}": source for index, source in enumerate(sources)
    }
    total_rows = sum(
        _write_micro_batches(source, order, num_batches, f"{path}/waiting")
        for path, source in sources_by_path.items()
    )
    runner = StreamRunner(
        f"{root}/progress",
        state_partitions=min(
            get_shuffle_partitions(spark), 1 + total_rows // _MIN_STATE_ROWS
        ),
    )
    for batch_id in range(num_batches):
        pending_paths = [
            path
            for path in sources_by_path
            if files.exists(spark, f"{path}/waiting/delivery={batch_id}")
        ]
        for path in pending_paths:
            files.rename(
                spark, f"{path}/waiting/delivery={batch_id}", f"{path}/inbox/{batch_id}"
            )
        if pending_paths:
            input_schemas = {
                f"{path}/inbox/*": source.schema
                for path, source in sources_by_path.items()
            }
            await_all(
                job(
                    *(
                        spark.readStream.schema(schema).parquet(input_path)
                        for input_path, schema in input_schemas.items()
                    ),
                    runner,
                )
            )


def _write_micro_batches(df: DataFrame, order: str, num_batches: int, path: str) -> int:
    sort_key = (
        F.unix_micros(order) if dict(df.dtypes)[order] == "timestamp" else F.col(order)
    )
    quantiles = [index / num_batches for index in range(1, num_batches + 1)]
    total_rows, upper_bounds = df.agg(
        F.count("*"), F.percentile_approx(sort_key, quantiles, 100)
    ).first()
    if not total_rows:
        df.write.parquet(f"{path}/delivery=0")
        return 0
    # Cap the file size: the input is often already sorted, so a batch would otherwise have too few files to use all cores.
    max_rows_per_file = max(
        _MIN_FILE_ROWS,
        math.ceil(1.1 * total_rows / (num_batches * get_parallelism(df.sparkSession))),
    )
    # The percentile bounds ignore nulls and round very large numbers, so unmatched rows fall back to the last batch.
    batch_id_cases = (
        F.when(sort_key <= upper_bound, batch_id)
        for batch_id, upper_bound in enumerate(upper_bounds or [])
    )
    batched_df = df.withColumn(
        "delivery", F.coalesce(*batch_id_cases, F.lit(num_batches - 1))
    )
    batched_df.write.option("maxRecordsPerFile", max_rows_per_file).partitionBy(
        "delivery"
    ).parquet(path)
    return total_rows
