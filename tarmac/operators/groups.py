"""Groups of rows that are the same thing, directly or through others."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.ids import id_number
from tarmac.schemas import AIRPORT_COLUMNS
from tarmac.session import new_work_dir


def _written(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "groups")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group) for every node, where group is the smallest node reachable over links (a, b).

    In each round a node takes the smallest group among its neighbours, and then the
    group of that group's node, so the reach grows by more than double. Each round is
    written, which keeps the plan short and survives lost executors.
    """
    both = _written(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct())
    groups = _written(nodes.select("node", F.col("node").alias("group")))
    while True:
        near = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("near"))
        hooked = groups.join(near, groups["node"] == near["a"], "left").select("node", F.least("group", "near").alias("group"), F.col("group").alias("before"))
        heads = hooked.select(F.col("node").alias("head"), F.col("group").alias("next"))
        step = _written(hooked.join(heads, hooked["group"] == heads["head"]).select("node", F.col("next").alias("group"), "before"))
        groups = step.select("node", "group")
        if step.where("group != before").isEmpty():
            return groups


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Letters and digits of a name, without accents and in one letter case."""

    def plain(name: str | None) -> str | None:
        return None if name is None else "".join(c for c in unicodedata.normalize("NFD", name) if c.isalnum()).casefold()

    return names.map(plain)


def airport_aliases(airports: DataFrame) -> DataFrame:
    """Airport rows with the ID of the airport that each stands for, and how many rows it has.

    Two rows are the same airport when they share a code, or when their names agree and
    no code of one is as long as a code of the other (so no two codes contradict each
    other); and so on from row to row. '' is no code. main_APT_id is the smallest ID.

    Rows are never paired off: those with a code are linked to the first row that has
    it. Of the rows with one name, each is linked to the first row for every other set
    of code lengths that agrees with its own; there are only a few such sets.
    """
    rows = airports.select(
        *AIRPORT_COLUMNS, id_number("APT_id").alias("node"), plain_name("airport").alias("name"),
        F.array_distinct(F.filter(F.array("code_1", "code_2"), lambda c: c != "")).alias("codes"),
    )
    rows = _written(rows.withColumn("lengths", F.array_sort(F.array_distinct(F.transform("codes", F.char_length)))))
    by_code = rows.select("node", F.explode("codes").alias("code"))
    code_links = by_code.join(by_code.groupBy("code").agg(F.min("node").alias("b")), "code").select(F.col("node").alias("a"), "b")
    named = rows.where("name != ''")
    firsts = named.groupBy("name", F.col("lengths").alias("other")).agg(F.min("node").alias("b"))
    name_links = named.join(firsts, "name").where(~F.arrays_overlap("lengths", "other")).select(F.col("node").alias("a"), "b")
    groups = linked_groups(rows.select("node"), code_links.unionByName(name_links))
    mains = groups.groupBy("group").agg(F.count(F.lit(1)).alias("spellings")).join(rows.select(F.col("node").alias("group"), F.col("APT_id").alias("main_APT_id")), "group")
    return rows.join(groups.join(mains, "group"), "node").select(*AIRPORT_COLUMNS, "main_APT_id", "spellings")
