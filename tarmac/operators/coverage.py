"""Where the collection has holes: silent hours, and listed flights without details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.details import drop_unfinished
from tarmac.schemas import CARRIERS


def collection_coverage(polls: DataFrame, pages: DataFrame, details: DataFrame, carriers=CARRIERS) -> DataFrame:
    """One row per day and carrier from the first to the last stored day, days without data included.

    ``crawls`` and ``silent_hours`` go by the crawl's own clock; ``links`` and how
    many of them were fetched, detailed and finished go by the slice they lie in.
    """
    span = polls.agg(F.min("dt").alias("low"), F.max("dt").alias("high"), F.collect_set("corp").alias("seen"))
    listed = F.array(*[F.lit(c) for c in carriers])
    grid = span.select(F.explode(F.sequence("low", "high")).alias("dt"), F.array_union(listed, "seen").alias("corps"))
    grid = grid.select("dt", F.explode("corps").alias("corp"))

    crawls = (
        polls.select("corp", "query_date").distinct()
        .groupBy("corp", F.to_date("query_date").alias("dt"))
        .agg(F.count("query_date").alias("crawls"), F.count_distinct(F.hour("query_date")).alias("hours"))
    )
    fetched = pages.select("link").distinct().withColumn("fetched", F.lit(True))
    detailed = details.select("link").distinct().withColumn("detailed", F.lit(True))
    finished = drop_unfinished(details).select("link").distinct().withColumn("finished", F.lit(True))
    links = (
        polls.where(F.col("link").isNotNull()).select("dt", "corp", "link").distinct()
        .join(fetched, "link", "left").join(detailed, "link", "left").join(finished, "link", "left")
        .groupBy("dt", "corp")
        .agg(F.count("link").alias("links"), *[F.count(c).alias(c) for c in ("fetched", "detailed", "finished")])
    )
    counts = ("links", "fetched", "detailed", "finished")
    return grid.join(crawls, ["dt", "corp"], "left").join(links, ["dt", "corp"], "left").select(
        "dt", "corp",
        F.coalesce("crawls", F.lit(0)).alias("crawls"),
        (24 - F.coalesce("hours", F.lit(0))).alias("silent_hours"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
    )
