"""Overlap of groups by their members, and search for many names in many texts.

Both avoid comparing everything with everything: members meet only within the
sets they form, and a name meets a text only where the text has its first letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandpulse.operators.collection import broadcast_if_small

# Members of more groups than this have their pairs made by several tasks.
WIDE_SET = 256
# Letters of a name that select the texts to search.
KEY_LETTERS = 4


def shared_members(rows: DataFrame, group: str, member: str, wide: int = WIDE_SET) -> DataFrame:
    """Pairs of groups with common members: ``group_a, group_b, members_a, members_b, shared``.

    Many members are in the same groups, so members are counted per different set of
    groups and only these sets are paired up. A member of very many groups has one row
    per group by then, dealt anew over the tasks.
    """
    pairs = rows.select(F.col(group).alias("group"), F.col(member).alias("member")).distinct()
    sets = (pairs.groupBy("member").agg(F.array_sort(F.collect_set("group")).alias("groups"))
            .groupBy("groups").agg(F.count(F.lit(1)).alias("n")))
    sizes = sets.select("n", F.explode("groups").alias("group")).groupBy("group").agg(F.sum("n").alias("members"))
    firsts = sets.where(F.size("groups") > 1).select("n", "groups", F.posexplode("groups").alias("i", "group_a"))
    is_wide = F.size("groups") > wide
    firsts = firsts.where(~is_wide).unionByName(firsts.where(is_wide).repartition("group_a"))
    shared = (firsts.select("n", "group_a", F.explode(F.slice("groups", F.col("i") + 2, F.size("groups"))).alias("group_b"))
              .groupBy("group_a", "group_b").agg(F.sum("n").alias("shared")))
    return (shared.join(sizes.select(F.col("group").alias("group_a"), F.col("members").alias("members_a")), "group_a")
            .join(sizes.select(F.col("group").alias("group_b"), F.col("members").alias("members_b")), "group_b"))


def containing(rows: DataFrame, text: str, keep: list[str], names: DataFrame, letters: int = KEY_LETTERS) -> DataFrame:
    """``keep`` and ``name`` for every ``name`` that occurs in ``text``, also inside words.

    The text's stretches of ``letters`` letters are joined with the beginnings of the names;
    the whole name is compared only where its beginning occurs. ``names`` are all different.
    """
    keys = broadcast_if_small(names.select("name", F.substring("name", 1, letters).alias("key")))

    def stretches_of(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substring(F.col(text), i, F.lit(n)))

    # A name may be shorter than a stretch, so shorter ones count too.
    stretches = F.flatten(F.array(*map(stretches_of, range(1, letters + 1))))
    found = rows.where(F.length(text) > 0).select(*keep, text, F.explode(F.array_distinct(stretches)).alias("key"))
    return found.join(keys, "key").where(F.contains(F.col(text), F.col("name"))).select(*keep, "name")
