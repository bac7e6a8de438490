"""Join helpers that broadcast a DataFrame only when it is known to be small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 << 20
_HOT_KEYS = 1000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate from the source files; very large if there are no statistics."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast limit."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its estimated size is within the limit.

    A larger table falls back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` if the keys can be broadcast; otherwise return `df` unchanged.

    Use this before joining a large table to a small batch, to avoid shuffling the whole table.
    """
    if not is_broadcastable(keys_df):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_column: str
) -> DataFrame:
    """Inner-join `df` to a lookup table with one row per `join_key`, dropping `count_column`.

    `count_column` holds the number of rows in `df` with each key. The 1,000 most frequent keys use
    a broadcast join and bypass the shuffle, so no shuffled key can account for more than 0.1% of
    all rows.
    """
    hot_keys_df = F.broadcast(
        lookup_df.orderBy(F.desc(count_column), join_key)
        .limit(_HOT_KEYS)
        .drop(count_column)
    )
    non_skewed_df = df.join(hot_keys_df, join_key, "left_anti").join(
        lookup_df.drop(count_column), join_key
    )
    return df.join(hot_keys_df, join_key).unionByName(non_skewed_df)
