"""Tokenising and word counts on hand-written lines, and sketches against exact counts."""

import pytest
from pyspark.sql import functions as F

from fixtures import lines
from topup.operators import words
from topup.plans import text


def tokens_of(spark, line):
    rows = words.tokenize(lines(spark, [line])).orderBy("pos").collect()
    return [r["word"] for r in rows]


@pytest.mark.parametrize("line,expected", [
    ("a b a", ["a", "b", "a"]),
    ("A a,", ["A", "a,"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("x　y", ["x　y"]),
    ("end\r", ["end\r"]),
])
def test_tokens(spark, line, expected):
    assert tokens_of(spark, line) == expected


def test_positions_are_one_based(spark):
    rows = words.tokenize(lines(spark, ["p q"])).orderBy("pos").collect()
    assert [(r["pos"], r["word"]) for r in rows] == [(1, "p"), (2, "q")]


def test_word_count_and_top_words(spark):
    df = lines(spark, ["b a b", "c b a", "a"])
    counts = {r["word"]: r["n"] for r in words.word_count(df).collect()}
    assert counts == {"a": 3, "b": 3, "c": 1}
    top = words.top_words(words.word_count(df), 2).collect()
    assert [(r["rank"], r["word"], r["n"]) for r in top] == [(1, "a", 3), (2, "b", 3)]


@pytest.fixture(scope="module")
def exact(spark, data_dir):
    counts = text.word_count(spark, f"{data_dir}/sf0.1")
    rows = counts.collect()
    return {r["word"]: r["n"] for r in rows}


def test_approx_distinct_words_within_two_percent(spark, data_dir, exact):
    r = text.approx_distinct_words(spark, f"{data_dir}/sf0.1").first()
    assert abs(r["distinct_words"] - len(exact)) <= 0.02 * len(exact)
    assert r["tokens"] == sum(exact.values())


def test_approx_top_words_bounds(spark, data_dir, exact):
    got = {r["word"]: r["n"] for r in text.approx_top_words(spark, f"{data_dir}/sf0.1").collect()}
    total = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    for w, c in exact.items():
        if c > twentieth + 0.002 * total:
            assert w in got


def test_word_count_law_sum_equals_tokens(spark, data_dir):
    folder = f"{data_dir}/odd"
    total = text.word_count(spark, folder).agg(F.sum("n")).first()[0]
    assert total == text.tokenize(spark, folder).count()
