"""Deterministic, exact-size sampling stratified by pickup zone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.identity import NATURAL_KEY
from flagfall.functions.zones import lookup_by_zone
from flagfall.operators.order_statistics import (
    find_band_at_position,
    percentile_position,
    with_running_counts,
)

MEASURES = ("trip_distance", "fare_amount")
SEED = 42

_BAND_BITS = 16


def trip_sample(fact: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the natural key and main measures for a 1% stratified sample of trips."""
    return stratified_sample(fact.select(*NATURAL_KEY, *MEASURES), seed)


def stratified_sample(fact: DataFrame, seed: int, percent: int = 1) -> DataFrame:
    """Sample `percent` of each zone's trips, rounded up, with an inverse-probability `weight`.

    The trips with the lowest key hashes (`ticket`) are selected. A histogram of hash bands locates
    each zone's cutoff, so only rows up to the cutoff band are shuffled and no zone is fully sorted.
    """
    zone_col = "pickup_location_id"
    band = F.col("band")
    # Only a small zone can have its cutoff above twice the expected hash value, so all higher
    # hashes share one overflow band, which keeps the histogram small.
    overflow_band = (2 * percent << _BAND_BITS) // 100
    hashed_df = fact.withColumn(
        "ticket", F.xxhash64(F.lit(seed), *NATURAL_KEY)
    ).withColumn(
        "band",
        F.least(F.shiftrightunsigned("ticket", 64 - _BAND_BITS), F.lit(overflow_band)),
    )
    sample_size = percentile_position(percent, F.col("size"))
    histogram = with_running_counts(
        hashed_df.groupBy(zone_col, "band").count(), [zone_col]
    )
    cutoffs = (
        find_band_at_position(histogram, sample_size)
        .withColumn("weight", F.col("size") / sample_size)
        .collect()
    )

    def lookup_cutoff(field: str, data_type: str = "bigint") -> Column:
        return lookup_by_zone(
            {row[zone_col]: row[field] for row in cutoffs}, zone_col, data_type
        )

    rank_in_band = F.row_number().over(
        Window.partitionBy(zone_col, band).orderBy("ticket", *NATURAL_KEY)
    )
    return (
        # Unlike a join, a filter is pushed below the deduplication of a derived fact table.
        hashed_df.filter(band <= lookup_cutoff("band"))
        .withColumn("place", rank_in_band)
        .filter(
            (band < lookup_cutoff("band"))
            | (F.col("place") <= lookup_cutoff("position"))
        )
        .select(*fact.columns, lookup_cutoff("weight", "double").alias("weight"))
    )
