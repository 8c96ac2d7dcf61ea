"""Stratified sampling with a fixed sample size per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number


def stratified_sample(df: DataFrame, stratum_col: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum uniformly. The result depends only on the row values.

    Each row gets a pseudo-random exponential sort key, and the rows with the smallest keys are selected.
    Duplicate rows are grouped and counted: the smallest keys of n rows are cumulative sums of exponential
    spacings with rates n, n - 1 and so on, and at most ``sample_size`` of them can be selected. For sizes
    up to 1,000, Spark applies the limit per task before the final shuffle, so no task collects a full stratum.
    """
    uniform = f"(shiftrightunsigned(xxhash64({', '.join(df.columns)}, _copy), 11) + 1) / {2**53}D"
    spacing = expr(f"-ln({uniform}) / (_copies - _copy + 1)")
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_copy", expr(f"explode(sequence(1, least(_copies, {sample_size})))")
        )
        .withColumn(
            "_ticket",
            F.sum(spacing).over(Window.partitionBy(*df.columns).orderBy("_copy")),
        )
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(stratum_col).orderBy("_ticket", *df.columns)
            ),
        )
        .filter(f"_place <= {sample_size}")
        .select(*df.columns)
    )
