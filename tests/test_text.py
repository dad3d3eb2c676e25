"""Accent folding against Python's own Unicode tables."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from enrollmart.functions import text


def _folded(value: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c) != "Mn")


def test_every_decomposable_character_folds_as_in_unicode(spark):
    letters = [chr(c) for c in range(0x21, 0x30000) if not 0xD800 <= c < 0xE000]
    odd = [c for c in letters if unicodedata.normalize("NFD", c) != c] + ["ß", "ø", "á", "한글 é #5", "\U0001D15E x", ""]
    rows = spark.createDataFrame([(c,) for c in odd], "c string").repartition(8)
    found = {r["c"]: r["f"] for r in rows.select("c", text.fold_accents(F.col("c")).alias("f")).collect()}
    assert {c: f for c, f in found.items() if f != _folded(c)} == {}


def test_addresses_keep_punctuation_and_labels_lose_it(spark):
    row = spark.createDataFrame([("  Cra. 7 # 5-10 Núñez　", None)], "a string, b string")
    found = row.select(
        text.normalize_address(F.col("a")), text.normalize_text(F.col("a")), text.normalize_text(F.col("b")), text.normalize_address(F.col("b"))
    ).first()
    assert tuple(found) == ("cra. 7 # 5-10 nunez", "cra 7  510 nunez", None, None)


def test_western_labels_keep_only_plain_letters(spark):
    letters = [chr(c) for c in (*range(0x21, 0x370), *range(0x2010, 0x2028)) if not chr(c).isspace()]
    odd = letters + ["Straße 5º", "JOAQUÍN STRAẞMANN", "“Mejía” – Ñuñoa"]
    rows = spark.createDataFrame([(f"x{c}x",) for c in odd], "c string").repartition(8)
    found = {r["c"]: (r["t"], r["a"]) for r in rows.select("c", text.normalize_text(F.col("c")).alias("t"), text.normalize_address(F.col("c")).alias("a")).collect()}
    lowered = {r["c"]: r["l"] for r in rows.select("c", F.lower("c").alias("l")).collect()}
    kept = {c: "".join(x for x in _folded(low) if x in "abcdefghijklmnopqrstuvwxyz0123456789" or x.isspace()) for c, low in lowered.items()}
    assert {c: f for c, f in found.items() if f != (kept[c], _folded(lowered[c]))} == {}
