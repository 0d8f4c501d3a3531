"""Deduplicate landing tables, where retries can leave several responses to the same request."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.runtime.scratch import materialize
from legwork.runtime.sizing import broadcast_if_small, is_cheap_to_shuffle


def recency_rank(*keys: str) -> Column:
    """Rank the responses for each request key by recency, starting at 1 for the latest."""
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    )


def get_latest_responses(responses_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest response for each request key. Spark drops most older responses before the shuffle."""
    return (
        responses_df.withColumn("recency", recency_rank(*keys))
        .filter("recency = 1")
        .drop("recency")
    )


def get_latest_without_payload_shuffle(
    responses_df: DataFrame, *keys: str
) -> DataFrame:
    """Like `get_latest_responses`, but avoid shuffling large payloads for ranking. Scans `responses_df` twice."""
    if is_cheap_to_shuffle(responses_df):
        return get_latest_responses(responses_df, *keys)
    latest_ids_df = materialize(
        get_latest_responses(
            responses_df.select(*keys, "fetch_id", "fetched_at"), *keys
        ).select("fetch_id")
    )
    return responses_df.join(broadcast_if_small(latest_ids_df), "fetch_id", "left_semi")
