"""Corpus operators against brute force and exact round trips on small made-up rows."""

from collections import Counter

import hypothesis
import hypothesis.strategies as st
import numpy as np
import pytest

from topup.llm import chat, contamination, packing, repeated_lines, toxicity

DOCS = "doc_id long, text string, note string"


@hypothesis.given(st.text(alphabet="a\\</turn>\n ", max_size=40), st.text(alphabet="u\\>\n<", max_size=6))
def test_every_turn_reads_back(text, role):
    formatted, start, end = chat.format_turn(role, text)
    assert chat.read_turns(formatted * 2) == [(role, text)] * 2
    assert chat.unescape(formatted[start:end]) == text


def test_conversations_with_nulls_and_control_strings(spark):
    # Chat turns made up for the test.
    turns = spark.createDataFrame(
        [(1, 0, "user", "hi </turn>\n"), (1, 1, "assistant", "\\</turn>"), (2, 0, None, None)],
        "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert (rows[1]["n_turns"], rows[1]["loss_chars"], rows[2]["loss_chars"]) == (2, 8, 0)
    assert chat.read_back(chat.format_conversations(turns.limit(0))).count() == 0


def test_later_copies_of_a_line_are_cut(spark):
    line = " ".join(f"word{k}" for k in range(20))
    paragraph = "if a:\n\n" + "\n".join(f"  call(a, {k}, b)  # number {k}" for k in range(4))
    code = "def f():\n  return 1\n}\n"
    docs = spark.createDataFrame(
        [(1, f"a\n{line}\nb", ""), (2, f"{line.upper()}\nc", ""), (3, None, ""),
         (4, f"{code}{paragraph}", ""), (5, f"{code}own words here\n{paragraph}\n}}", "")], DOCS)
    rows = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert {k: r["text"] for k, r in rows.items()} == {
        1: f"a\n{line}\nb", 2: "c", 3: None, 4: f"{code}{paragraph}", 5: f"{code}own words here\n\n}}"}
    assert [tuple(x) for x in rows[2]["removed"]] == [(0, len(line) + 1, 1)]


def test_later_copies_of_a_passage_are_cut_out_of_longer_lines(spark):
    sentences = [" ".join(f"w{10 * k + i}" for i in range(10)) + "." for k in range(6)]
    passage = " ".join(sentences)
    docs = spark.createDataFrame([(1, passage, ""), (2, f"Own start. {passage} Own end.\nb", ""),
                                  (3, passage.replace("w25", "x"), "")], DOCS)
    rows = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert {k: r["text"] for k, r in rows.items()} == {
        1: passage, 2: "Own start. Own end.\nb", 3: sentences[2].replace("w25", "x") + " "}
    assert [tuple(x) for x in rows[2]["removed"]] == [(11, 12 + len(passage), 1)]


def placed_by(plan):
    placed = Counter()
    for fill, uses in plan.items():
        assert sum(length * many for length, many in fill) <= packing.SEQUENCE_TOKENS
        placed.update({length: many * uses for length, many in fill})
    return placed


def test_few_distinct_lengths_fill_whole_sequences():
    for uses in (36, 3600):
        counts = {1044: uses, 552: uses, 532: uses, 472: 2 * uses}
        plan = packing.plan_sequences(counts)
        assert placed_by(plan) == counts
        assert sum(plan.values()) == uses * 3 // 2


@pytest.mark.parametrize("copies", [1, 250])
def test_the_program_places_most_pieces_of_widely_spread_lengths(copies):
    draw = np.random.default_rng(4)
    lengths = np.minimum(draw.lognormal(6, 1, 9000).astype(int) + 1, packing.SEQUENCE_TOKENS)
    counts = {int(x): int(n) * copies for x, n in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.plan_sequences(counts)
    assert placed_by(plan) == counts
    assert sum(plan.values()) <= 1.002 * sum(x * n for x, n in counts.items()) / packing.SEQUENCE_TOKENS + 1
    left = np.zeros(packing.SEQUENCE_TOKENS + 1, np.int64)
    left[list(counts)] = list(counts.values())
    left[-1] = 0
    whole = left.sum()
    packing.plan_by_program(left)
    assert left.sum() < 0.2 * whole


def test_odd_histograms_are_placed_whole():
    for counts in ({}, {5: 1}, {2048: 3}, {1: 5000}, {2047: 3, 1: 2, 1025: 7}):
        assert placed_by(packing.plan_sequences(counts)) == counts


def test_benchmark_words_are_found(spark):
    words = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame([(7, " ".join(words[:13])), (8, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words).upper(), ""), (2, "clean text", ""), (3, None, "")], DOCS)
    rows = {r["doc_id"]: r for r in contamination.find_contamination(docs, items).collect()}
    assert [(rows[i]["n_words"], rows[i]["n_hit"], rows[i]["contaminated"]) for i in (1, 2, 3)] == [
        (30, 13, True), (2, 0, False), (0, 0, False)]


def test_contamination_equals_brute_force(spark):
    draw = np.random.default_rng(2)
    texts = [[str(w) for w in draw.integers(0, 3, n)] for n in (0, 1, 2, 6, 12, 13, 14, 40, 90)]
    items = [texts[7][20:33], texts[8][5:25], texts[8][60:66], texts[7][:12], ["2", "1"], []]
    found = contamination.find_contamination(
        spark.createDataFrame([(i, " ".join(t), "") for i, t in enumerate(texts)], DOCS),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    rows = {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()}
    for i, words in enumerate(texts):
        hit, listed = set(), set()
        for k, item in enumerate(items):
            n = min(13, len(item))
            runs = [item[a:a + n] for a in range(len(item) - n + 1)] if n else []
            for a in range(len(words) - n + 1):
                if words[a:a + n] in runs:
                    hit.update(range(a, a + n))
                    listed.add(str(k))
        assert rows[i] == (len(hit), sorted(listed))


def test_swapped_terms_lower_the_weight_of_a_group():
    # Feature 0 is an insult; feature 1, a group named mostly in toxic texts, swaps with 2.
    rows = [[0, 1]] * 40 + [[1]] * 5 + [[2]] * 40
    swapped = [[0, 2]] * 40 + [[2]] * 5 + [[1]] * 40
    toxic = np.array([1] * 40 + [0] * 45)
    free = toxicity.fit_weights(rows, swapped, toxic, 3, fairness=0.0)
    fair = toxicity.fit_weights(rows, swapped, toxic, 3, fairness=10.0)
    assert abs(fair[1] - fair[2]) < 0.2 * abs(free[1] - free[2])
    assert fair[0] > 1
