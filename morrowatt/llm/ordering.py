"""Global prefix sums, using range partitioning to avoid a single-partition sort."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.llm.batches import lengths_to_offsets
from morrowatt.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add `before`: the sum of the integer `weight_col` over preceding rows in `order_by` order."""

    def add_partition_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            prefix_sums = running_total + lengths_to_offsets(
                batch[weight_col].to_numpy(zero_copy_only=False)
            )
            running_total = prefix_sums[-1]
            yield batch.append_column("before", pa.array(prefix_sums[:-1]))

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumn("part", F.spark_partition_id())
    output_schema = sorted_df.withColumn("before", F.lit(0).cast("long")).schema
    local_sums = materialize(
        sorted_df.mapInArrow(add_partition_prefix_sums, output_schema)
    )
    partition_totals = dict(
        local_sums.groupBy("part").agg(F.sum(F.col(weight_col).cast("long"))).collect()
    )
    offsets = np.cumsum(
        [
            partition_totals.get(i - 1, 0)
            for i in range(max(partition_totals, default=0) + 1)
        ]
    )
    return local_sums.withColumn(
        "before", F.lit(offsets)[F.col("part")] + F.col("before")
    ).drop("part")
