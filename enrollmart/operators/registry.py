"""Surrogate keys that outlive a run: what has a key keeps it, and new members are numbered on.

A registry is a table of known members with their keys.  Merging a delivery
into it never renumbers, so references stored anywhere stay valid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keys import ordered_key


def identity(columns: Sequence[str]) -> Column:
    """Two hashes that stand for the values of ``columns``, nulls told from each other's places.

    Joining on them moves 16 bytes a row instead of the columns themselves.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns]
    return F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit("b"), *cells).alias("b"))


def merge_labels(known: DataFrame, labels: DataFrame) -> DataFrame:
    """Known (dimension, label_key, label) rows and those new in ``labels``, numbered on per dimension in key order."""
    largest = known.groupBy("dimension").agg(F.max("label_key").alias("_last"))
    new = labels.join(known.select("dimension", "label"), ["dimension", "label"], "left_anti")
    place = F.row_number().over(Window.partitionBy("dimension").orderBy("label_key"))
    numbered = new.join(largest, "dimension", "left").withColumn("label_key", (F.coalesce("_last", F.lit(0)) + place).cast("long"))
    return known.select("dimension", "label_key", "label").union(numbered.select("dimension", "label_key", "label"))


def merge_rows(known: DataFrame, members: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Known rows and those new in ``members``, which are numbered on in the order of their own ``key``.

    Both have ``key`` and ``columns``, whose values name a member.
    """
    last = known.agg(F.max(key)).first()[0] or 0
    new = members.withColumn("_id", identity(columns)).join(known.select(identity(columns).alias("_id")), "_id", "left_anti")
    numbered = ordered_key(new.drop("_id").withColumnRenamed(key, "_own"), ["_own"], key, start=last + 1)
    return known.select(key, *columns).union(numbered.select(key, *columns))


def merge_versions(known: DataFrame, versions: DataFrame, profile: Sequence[str], student: str, run_key: int) -> DataFrame:
    """The history of versions after a delivery: (student_key, profile, first_semester, active, created_key, updated_key).

    ``known`` is the history before, ``versions`` the delivery's own versions
    with their current flags. A student of the delivery has the version that
    the delivery flags; a student it lacks keeps the old flag. ``run_key``
    stamps new versions and those whose flag changes.
    """
    kept = ["student_key", *profile, "first_semester"]
    flags = versions.select(identity(profile).alias("_id"), F.col("active").alias("_now"))
    old = known.withColumn("_id", identity(profile)).join(flags, "_id", "left").drop("_id")
    # A current version that is not delivered any more stays current only if its student is gone as well.
    lapsed = F.col("active") & F.col("_now").isNull()
    present = versions.where("active").select(F.col(student).alias("_present"))
    unsure = old.where(lapsed).join(present, F.col(student) == F.col("_present"), "left")
    settled = old.where(~lapsed).withColumn("_now", F.coalesce("_now", F.lit(False)))
    old = settled.unionByName(unsure.withColumn("_now", F.col("_present").isNull()).drop("_present"))
    stamp = F.when(F.col("_now") == F.col("active"), F.col("updated_key")).otherwise(F.lit(run_key))
    old = old.select(*kept, F.col("_now").alias("active"), "created_key", stamp.cast("int").alias("updated_key"))
    last = known.agg(F.max("student_key")).first()[0] or 0
    new = versions.withColumn("_id", identity(profile)).join(known.select(identity(profile).alias("_id")), "_id", "left_anti")
    numbered = ordered_key(new.drop("_id").withColumnRenamed("student_key", "_own"), ["_own"], "student_key", start=last + 1)
    run = F.lit(run_key).cast("int")
    return old.union(numbered.select(*kept, "active", run.alias("created_key"), run.alias("updated_key")))
