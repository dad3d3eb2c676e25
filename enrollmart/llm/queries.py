"""The corpus operators applied to whole tables: each job takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    decontamination,
    licences,
    mixing,
    personal_data,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    similarity_join,
    toxicity,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other: the group of each, named by its smallest id."""
    groups = similarity_join.similarity_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once every passage of 200 bytes that occurs elsewhere too is taken out."""
    left = repeated_passages.remove_repeats(table(spark, folder, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return mixing.taken_words(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether base tests and learned rules keep it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.fit_rules(docs, table(spark, folder, "labels"))
    measured = [F.col(f"statistics.{name}") for name in quality_rules.STATISTICS]
    return quality_rules.judge(docs, rules).select("doc_id", *measured, "base_failed", "kept")


def held_out(doc_id: str = "doc_id"):
    """One document in five, by its id, on which no toxicity model is fitted."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled toxic, by a lexicon learned outside the held-out fifth."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity.fit_lexicon(docs, table(spark, folder, "labels").where(~held_out()))
    scores = toxicity.score_texts(docs, lexicon)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.scan(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = table(spark, folder, "documents")
    return personal_data.find(docs, personal_data.fit_judge(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document contains, whole or edited."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def licence_families(spark: SparkSession, folder: str) -> DataFrame:
    """The licence each document states: the family of its likeliest notice, how many notices it has, and the match."""
    docs = table(spark, folder, "documents")
    found = licences.licence_notices(docs, licences.fit_licences(docs))
    best = F.array_max(F.transform("notices", lambda n: F.struct((n["family"] != "unknown").alias("known"), n["probability"], n["resemblance"], n["family"])))
    return found.select(
        "doc_id",
        F.coalesce(best["family"], F.lit("none")).alias("family"),
        F.size("notices").alias("n_notices"),
        best["probability"].alias("probability"),
        best["resemblance"].alias("resemblance"),
    )


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable embedding's place on the leading components, with what each component explains."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(rows)
    explained = [float(e) for e in model.explained] if model else []
    parts = whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows if model else 0).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt to eight shards of near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("text"), text).alias("b")).alias("same"),
    )
    dealt = sharding.balanced_shards(rows, F.col("size"), [F.col("same")])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
