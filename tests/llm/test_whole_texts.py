"""Corpus operators against plain Python on small rows made up for the test: nulls, empty and very
long texts, ties, repeated rows, texts that share an id, and extra columns with clashing names.

All credentials below are invented.
"""

import os
import re
import zlib
from collections import Counter
from urllib.parse import quote

import numpy as np
import pytest

from topup.llm import contamination, packing, quality, secret_scan, token_store, urls
from topup.llm.tokens import WORD_TOKENIZER

COLUMNS = ["doc_id", "text", "blob", "spans", "version", "row", "words", "doc", "rule", "key"]
DOCS = "doc_id long, text string, " + ", ".join(f"{c} string" for c in COLUMNS[2:])

KEY = "AKIA" + "ABCDEFGH" * 3
LONG = " ".join(f"w{k % 997} secret = value{k}x" for k in range(4000))
TEXTS = [None, "", " \n\t ", "one", "No secrets here, é 日本 𝄞.", f"𝄞 token: '{KEY}' and {KEY}",
         "PassWord=abc password=abcdef api-key: x apikey : 0123456789abcdef0123456789abcdef",
         "0" * 23 + "g" + "f" * 24 + "G" + "a1" * 40, LONG, "a b c a b c\na b c\na b c", "# $ % &\n# $ % &\nAB! C?"]
TEXTS.append(" ".join(f"v{k}" for k in range(60)))
ROWS = [*enumerate(TEXTS), (5, TEXTS[5]), (5, TEXTS[6]), (3, TEXTS[8]), (None, TEXTS[7]), (None, None)]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, *COLUMNS[2:]) for i, t in rows], DOCS)


def secrets(text):
    """(start, rank, end, kind) of every secret, found with Python's own patterns."""
    text, found = text or "", []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets_equal_plain_patterns(spark):
    docs = documents(spark, ROWS)
    ledger = secret_scan.scan_unseen(docs)
    found = secret_scan.find_secrets(docs, ledger).collect()
    assert Counter((r["doc_id"], tuple(tuple(s) for s in r["spans"])) for r in found) == Counter(
        (i, tuple(secrets(t))) for i, t in ROWS)


def test_masks_keep_all_other_text_and_columns(spark):
    docs = documents(spark, ROWS)
    masked = secret_scan.mask_secrets(docs, secret_scan.scan_unseen(docs))
    assert masked.columns == COLUMNS

    def plain(text):
        parts, at = [], 0
        for start, _, end, _ in secrets(text):
            if start >= at:
                parts += [text[at:start], "[secret]"]
            at = max(at, end)
        return text if text is None else "".join(parts) + text[at:]

    assert Counter(tuple(r) for r in masked.collect()) == Counter(
        (i, plain(t), *COLUMNS[2:]) for i, t in ROWS)


def test_the_ledger_keeps_texts_from_a_second_scan(spark):
    first = secret_scan.scan_unseen(documents(spark, ROWS[:6]))
    second = secret_scan.scan_unseen(documents(spark, ROWS), first)
    texts = {t or "" for _, t in ROWS}
    assert first.count() + second.count() == len(texts) * len(secret_scan.RULES)
    assert second.join(first, ["blob", "rule"]).isEmpty()
    ledger = first.union(second)
    assert secret_scan.scan_unseen(documents(spark, ROWS), ledger).isEmpty()
    newer = secret_scan.Rule("access", "AKIA[A-Z]+", group=0, least=4, version=2)
    again = secret_scan.scan_unseen(documents(spark, ROWS), ledger, (secret_scan.RULES[0], newer))
    assert again.count() == len(texts) and {r["rule"] for r in again.collect()} == {"access@2"}


def encoded(text, end_id):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json").encode(
        text or "", add_special_tokens=False).ids + [end_id]


def test_token_files_read_back(spark, run_dir):
    token_store.write_token_ids(documents(spark, ROWS), f"{run_dir}/ids", WORD_TOKENIZER, end_id=2)
    rows = sorted(token_store.read_token_ids(spark, f"{run_dir}/ids").collect(), key=lambda r: r["start"])
    want = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    assert [r["doc_id"] for r in rows] == [i for i, _ in want]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [encoded(t, 2) for _, t in want]
    assert [r["start"] for r in rows] == np.cumsum([0] + [r["n_tokens"] for r in rows])[:-1].tolist()


def test_packed_pieces_make_up_their_documents(spark):
    rows = packing.pack_documents(documents(spark, ROWS)).collect()
    want = Counter()
    for i, text in ROWS:
        ids = np.array(encoded(text, 0), "<u4")
        want.update((i, k // 2048, k, len(part := ids[k:k + 2048]), zlib.crc32(part.tobytes()))
                    for k in range(0, len(ids), 2048))
    assert Counter(tuple(r)[:5] for r in rows) == want
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048


def counted(text):
    """Statistics of a text, counted word by word."""
    words = re.findall(r"[^ \t-\r]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_text_statistics_equal_plain_counts(spark):
    found = quality.text_statistics(documents(spark, ROWS)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in found.collect()) == Counter((i, *counted(t)) for i, t in ROWS)


def test_learned_rules_reject_what_the_labels_call_bad(spark):
    words = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(60)]
    docs = [(i, t + " ###" * (20 * (i % 3 == 0))) for i, t in enumerate(words)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), "t") for i in range(45)], "doc_id long, quality int, text string")
    kept = quality.keep_good(documents(spark, [*docs, (0, words[1]), (None, words[2])]), labels)
    assert kept.columns == COLUMNS
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["text"]) for r in kept.collect()) == sorted(
        [(-1, words[2]), (0, words[1]), *((i, t) for i, t in docs if i % 3)])


def test_clean_texts_stay_where_another_with_their_id_goes(spark):
    passage = " ".join(f"b{k}" for k in range(13))
    items = spark.createDataFrame([("x", passage, "w")], "item_id string, text string, words string")
    rows = [(1, passage), (1, "clean"), (2, f"{passage} {passage}"), (2, passage), (None, passage), (None, None)]
    kept = contamination.remove_contaminated(documents(spark, rows), items)
    assert kept.columns == COLUMNS
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, "clean"), (None, None)}
    hits = contamination.find_contamination(documents(spark, rows), items).select("doc_id", "n_words", "n_hit")
    assert Counter(tuple(r) for r in hits.collect()) == Counter(
        [(1, 13, 13), (1, 1, 0), (2, 26, 26), (2, 13, 13), (None, 13, 13), (None, 0, 0)])


@pytest.mark.parametrize("listed", [0, 3, 400])
def test_urls_equal_plain_rules(spark, listed):
    made = [None, "", "no scheme", "http://", "HTTP://A.Example.COM/de/x?q", "http://example.com/d", "https://x.net",
            "https://a.example.net/en/p#f", "https://example.net/fr", "http://b.org/fr/", "http://b.org/en/",
            "http://notexample.com/de/", "http://example.com/de/", "http://example.com/de/"]
    made += [f"http://site{k}.info/{quote('é')}/{k}" for k in range(30)]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(made)],
                                  "page_id long, url string, host string, rule string")
    block = spark.createDataFrame([(f"http://site{k}.info/{quote('é')}/{k}",) for k in range(listed)], "url string")
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block",
             ("org", "/fr/"): "allow"}
    for r in urls.judge_urls(pages, block).collect():
        url = made[r["page_id"]] or ""
        rest = url.partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fits = [(h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, None))
        if verdict is None:
            site = re.match(r"site(\d+)\.", host)
            verdict = "block" if site and int(site[1]) < listed else "allow"
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)


def test_decontamination_moves_no_lists_of_words(spark, run_dir):
    documents(spark, [(1, "a b c"), (2, "d e")]).write.parquet(f"{run_dir}/docs")
    items = spark.createDataFrame([("i", "a b c")], "item_id string, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        plan = contamination.contaminated_texts(spark.read.parquet(f"{run_dir}/docs"), items) \
            ._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moved = [below for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning(doc" in line]
    assert moved and not any(" AS words" in line for line in moved)
