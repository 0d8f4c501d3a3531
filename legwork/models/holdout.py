"""Time-based train/test split for evaluating a model on an unseen day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hold_out_latest_day(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before the latest `day` and test rows from that day."""
    latest_day = F.lit(df.agg(F.max("day")).first()[0])
    return df.filter(F.col("day") < latest_day), df.filter(F.col("day") == latest_day)
