"""Bloom filter for pre-filtering joins in which only a few rows match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of Spark bitmaps in the filter. This caps it at 8 MB regardless of data size.
_BLOOM_BITMAP_COUNT = 2048
_BITMAP_BITS = 32768


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches of ``keys_df`` and non-matches.

    Uses a Bloom filter of 67 million bits. False positives in the first DataFrame increase as
    the filter fills up, which adds work but never changes a result.
    """
    key_hash = F.xxhash64(*keys)
    bitmap_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_BITMAP_COUNT))
    bit = F.pmod(key_hash, F.lit(_BITMAP_BITS))
    bloom_df = keys_df.groupBy(bitmap_index.alias("_page")).agg(
        F.bitmap_construct_agg(bit).alias("_bitmap")
    )
    joined_df = df.withColumn("_page", bitmap_index).join(
        F.broadcast(bloom_df), "_page", "left"
    )
    byte = F.conv(
        F.hex(F.substring("_bitmap", F.shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    )
    might_match = F.getbit(byte.cast("int"), (bit % 8).cast("int")).eqNullSafe(1)
    return joined_df.filter(might_match).select(*df.columns), joined_df.filter(
        ~might_match
    ).select(*df.columns)
