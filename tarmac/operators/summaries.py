"""Stored daily summaries of arrival delays, from which any period is answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of a quantile sketch. At this size a quantile's rank is off by about 0.2 percent
# of all flights, however many sketches are merged; small sets are kept in full.
SKETCH_SIZE = 2048
QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}


def daily_delay_summaries(delays: DataFrame) -> DataFrame:
    """One row per day and carrier: dt, corp, flights and a mergeable sketch of their arrival delays.

    ``delays`` comes from flight_delays() with dt; flights without an arrival delay do not count.
    """
    known = delays.where(F.col("arrival_delay_min").isNotNull())
    sketch = F.kll_sketch_agg_bigint(F.col("arrival_delay_min").cast("long"), F.lit(SKETCH_SIZE))
    return known.groupBy("dt", "corp").agg(F.count(F.lit(1)).alias("flights"), sketch.alias("delays"))


def delay_quantiles(summaries: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the arrival delay per carrier and overall (null carrier), from daily summaries."""
    merged = summaries.rollup("corp").agg(F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("delays", F.lit(SKETCH_SIZE)).alias("delays"))
    found = {name: F.kll_sketch_get_quantile_bigint("delays", F.lit(q)).cast("int") for name, q in QUANTILES.items()}
    return merged.withColumns(found).select("corp", "flights", *QUANTILES)
