"""Texts of extreme length, and corpora that hold the very data that the fixed rules miss."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from enrollmart.llm import personal_data, quality_rules, token_files


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The fixed rules as plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        odd = digits(m)[-1::-2], digits(m)[-2::-2]
        check = sum(map(int, odd[0])) + sum(sum(divmod(2 * int(d), 10)) for d in odd[1])
        found += [("card", *m.span())] if 14 <= len(digits(m)) <= 19 and check % 10 == 0 else []
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]


def test_fixed_rules_equal_plain_patterns():
    rng = random.Random(3)
    pieces = ["4111 1111 1111 1111", "10.0.0.255", "+1 (741) 555-3138", "a@b.co", "1.2", ".", "@", "+", "-", " ", "7", "0", "x", "99", "12345678901234"]
    for _ in range(4000):  # made-up numbers and addresses, glued together
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert sorted(personal_data.base_spans(text)) == sorted(_plain_spans(text)), text


def test_a_megabyte_of_digits_takes_no_time():
    began = time.perf_counter()
    assert personal_data.base_spans("7" * 1_000_000) == []
    assert time.perf_counter() - began < 20


def test_real_national_numbers_do_not_teach_the_judge_to_miss_them(spark):
    # Made-up numbers; most texts hold a national one, which the fixed rules don't cover.
    rng = random.Random(4)
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = [(i, f"write to u{i}@mail.example.org or call +1 {number()} today") for i in range(200)]
    rows += [(1000 + i, f"our phone is {number()} on week days, host 10.0.0.{i % 200}") for i in range(400)]
    judge = personal_data.fit_judge(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [f"our phone is {number()} on week days" for _ in range(50)]
    assert sum(bool(judge.accepted(t, [])) for t in texts) >= 45
    assert judge.accepted("rows 2019 to 2020, see 999.1.1.1 and 1.2.3", []) == []


def test_repeated_words_of_a_text_of_millions_of_words(spark):
    # A window of five words stands twice among four million others.
    text = "concat_ws(' ', transform(sequence(1, 4000000), i -> conv(i, 10, 36)), 'one two three four five - one two three four five')"
    statistics = spark.range(1).select(F.expr(text).alias("text")).select(quality_rules.text_statistics(F.col("text")).alias("s"))
    assert statistics.first()["s"]["n_repeat_words"] == 10


def test_one_token_file_is_read_by_several_tasks(spark, tmp_path):
    tokens = np.arange(5 * token_files.BLOCK_TOKENS + 3, dtype="<u4") % 50_000
    tokens.tofile(tmp_path / "long name é.bin")
    blocks = token_files.token_blocks(spark, str(tmp_path), 4)
    parts = blocks.select("block", "tokens", F.spark_partition_id().alias("task")).collect()
    assert len({p["task"] for p in parts}) > 1
    assert b"".join(p["tokens"] for p in sorted(parts, key=lambda p: p["block"])) == tokens.tobytes()
