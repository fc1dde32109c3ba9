"""Similarity joins against brute force over all pairs, on texts made up for the test."""

import numpy as np
import pytest

from topup.llm import cells, groups, near_copies, postings, similar_sets
from topup.llm.close_sets import CloseSets
from topup.llm.shingles import mixed

DOCS = "doc_id long, text string, n string, version string, first string, region string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "n", "v", "f", "r") for i, t in texts], DOCS)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    """doc_id, set size and smallest reachable doc_id of every text."""
    sets = [shingles(t, size) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = [i for i, _ in texts]
    return sorted((i, len(s), min(x for x, h in zip(ids, group) if h == g))
                  for i, s, g in zip(ids, sets, group))


def families(seed, many, words, changes):
    """Texts with up to ``changes`` words changed, each family around one text."""
    draw, texts = np.random.default_rng(seed), []
    for family in range(5):
        base = [f"w{family}x{k}" for k in range(words * (family + 1) // 3)]
        for _ in range(many):
            text = list(base)
            for at in draw.integers(0, len(base), draw.integers(0, changes + 1)):
                text[at] = f"c{draw.integers(0, 10**9)}"
            texts.append(" ".join(text))
    return texts


ODD = [None, "", " \t\n", "one", "One", "one two", "ONE  two\n", "b " * 3000, "b " * 3001, "é É", "É é",
       " ".join(f"long{k}" for k in range(30_000)), " ".join(f"long{k}" for k in range(100, 30_000))]


@pytest.mark.parametrize("small_cells", [False, True])
def test_groups_equal_brute_force(spark, monkeypatch, small_cells):
    if small_cells:  # regions are cut into cells and blocks
        monkeypatch.setattr(cells, "CELL_SETS", 12)
        monkeypatch.setattr(similar_sets, "DIRECT_SETS", 10)
    texts = list(enumerate(families(1, 24, 120, 5) + ODD))
    docs = documents(spark, texts + texts[5:9])  # repeated rows
    again = sorted(brute_force(texts, 4, 85) + brute_force(texts, 4, 85)[5:9])
    found = similar_sets.similar_groups(docs)
    assert sorted(tuple(r) for r in found.collect()) == again
    copies = near_copies.near_copies(docs)
    want = brute_force(texts, 5, 85)
    assert sorted(tuple(r) for r in copies.collect()) == sorted(
        (*w, w[0] == w[2]) for w in want + want[5:9])


def test_empty_table(spark):
    docs = documents(spark, [(1, "a")]).limit(0)
    assert similar_sets.similar_groups(docs).collect() == []
    assert near_copies.near_copies(docs).collect() == []
    assert similar_sets.keep_one_of_each(docs).columns == docs.columns


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(100)]
    changed = [{30: "x", 60: "y"}.get(i, w) for i, w in enumerate(words)]  # 86 of 106 runs of five
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(words[:50])), (3, "another text"),
            (4, "another text"), (1, " ".join(words)), (5, None), (5, None), (None, "no id"), (None, " ".join(words))]
    kept = similar_sets.keep_one_of_each(documents(spark, rows))
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:8]) for r in kept.collect()) == [
        (0, "no id"), (1, "w0 w1 w2"), (3, "another "), (3, "w0 w1 w2"), (5, ""), (5, "")]
    assert kept.columns == ["doc_id", "text", "n", "version", "first", "region"]


@pytest.mark.parametrize("percent", [80, 85])
def test_close_sets_share_as_many_marks_as_they_need(percent):
    draw = np.random.default_rng(1)
    for size in (1, 4, 5, 6, 7, 12, 40, 300, 2000):
        for _ in range(60):
            a = np.unique(draw.integers(0, 2**64, size, np.uint64, endpoint=False))
            gone = int(draw.integers(0, len(a) * (100 - percent) // 100 + 1))
            b = np.sort(draw.permutation(a)[gone:])
            if len(a) == len(b):
                continue
            pairs = [(need, other, len(np.intersect1d(x, y))) for need, x in similar_sets.part_marks(a, percent)
                     for other, y in similar_sets.part_marks(b, percent)]
            assert any(n >= max(1, need, other) for need, other, n in pairs)


def test_compared_pairs_grow_with_the_number_of_close_texts():
    def checks(many):
        base, counted = mixed(np.arange(1, 200, dtype=np.uint64)), []
        draw = np.random.default_rng(7)

        class Counted(CloseSets):
            def shared(self, one, others):
                counted.append(len(others))
                return super().shared(one, others)

        # All pairs share about 78 per cent: below the threshold, and no text is close to all.
        made = [np.sort(np.concatenate([draw.permutation(base)[12:], draw.integers(0, 2**64, 12, np.uint64)]))
                for _ in range(many)]
        sets = Counted(np.arange(many), made, 85)
        sets.compare(np.arange(many))
        return sum(counted)

    assert checks(600) <= 600


def test_a_signature_has_the_first_hash_of_every_order_in_one_pass_per_block():
    class Counted(np.ndarray):
        calls = 0

        def __array_ufunc__(self, ufunc, method, *inputs, **options):
            Counted.calls += 1
            return getattr(ufunc, method)(*map(np.asarray, inputs), **options)

    block = near_copies.BLOCK_HASHES
    for many, blocks in ((1, 1), (300, 1), (block, 1), (block + 1, 2), (3 * block + 5, 4)):
        hashes, Counted.calls = mixed(np.arange(1, many + 1, dtype=np.uint64)), 0
        found = near_copies.signature(hashes.view(Counted))
        assert found.tolist() == [min(int(h) * int(order) % 2**64 for h in hashes) for order in near_copies.ORDERS]
        assert Counted.calls == blocks


def test_shingles_are_sorted_and_distinct():
    for text in [*ODD, *families(2, 3, 90, 4), "a b c d " * 50]:
        hashes = groups.shingle_hashes(text, 4).tolist()
        assert hashes == sorted(set(hashes)) and len(hashes) == len(shingles(text, 4))


def test_odd_texts_have_marks():
    for text in ODD:
        hashes = groups.shingle_hashes(text, 4)
        if len(hashes):
            assert all(len(m) for _, m in similar_sets.part_marks(hashes))


def test_a_packed_mark_takes_six_bytes_and_keeps_its_place():
    draw = np.random.default_rng(3)
    posted = [(place, draw.integers(-2**63, 2**63, 200)) for place in (0, 1, 7, 2 * postings.BATCH_SETS - 1)]
    buckets, ends, places, marks = postings.packed(posted)
    assert places.itemsize + marks.itemsize == 6 and len(buckets) == len(ends) - 1
    found = sorted((int(p), int(b) << 32 | int(m) & 0xFFFFFFFF) for b, start, end in zip(buckets, ends, ends[1:])
                   for p, m in zip(places[start:end], marks[start:end]))
    assert found == sorted((p, (int(m) % 2**64) >> (32 - postings.BUCKET_BITS)) for p, marks in posted for m in marks)


def test_texts_are_shuffled_once_to_keep_one_of_each(spark, run_dir):
    documents(spark, [(1, "a b"), (2, "c d")]).select("doc_id", "text").write.parquet(f"{run_dir}/docs")
    group = "doc_id long, version long, n_shingles long, first struct<doc_id:long,version:long>"
    spark.createDataFrame([(1, 5, 3, (1, 5))], group).write.parquet(f"{run_dir}/groups")
    kept = groups.one_of_each_group(spark.read.parquet(f"{run_dir}/docs"),
                                    spark.read.parquet(f"{run_dir}/groups").hint("merge"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert ", once#" not in "".join(line for line in plan.splitlines() if "Exchange" in line)
