"""Finding benchmark passages in training documents.

The benchmark's windows of 13 normalised words are a small hash table. A document is scanned
in blocks of 7 words side by side: every window of 13 words holds one of them whole, so the
blocks that some benchmark window has point to all windows that may be hits. These are compared
word for word, and the words that any hit covers are counted, so that documents that repeat the
benchmark can be taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13

# Up to this many benchmark windows (about 150 bytes each) are sent to every executor;
# a larger benchmark is joined by a shuffle.
BROADCAST_WINDOWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def normal_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def block_words(size: int) -> int:
    """Words of a block, so short that every window of ``size`` words holds a whole one."""
    return (size + 1) // 2


def block_hashes(words: str, size: int) -> str:
    """SQL for the place and hash of every block, side by side, that a window of ``size`` words
    may hold. The words are named one by one, as a slice would copy the array for each."""
    n = block_words(size)
    block = ", ".join(f"{words}[i + {k}]" for k in range(n))
    return (f"if(size({words}) >= {size}, transform(sequence(0, size({words}) - {n}, {n}), "
            f"i -> struct({size} as size, i as at, xxhash64({block}, {size}) as hash)), "
            "cast(array() as array<struct<size:int,at:int,hash:bigint>>))")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the benchmark items, each with the items that hold it.

    An item with fewer words than a window is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             normal_words(F.col("text")).alias("words")).where("size(words) > 0")
    size = f"least({window}, size(words))"
    runs = items.select("item", F.explode(F.expr(
        f"transform(sequence(1, size(words) - {size} + 1), i -> slice(words, i, {size}))"))
        .alias("run"))
    return (runs.groupBy("run").agg(F.collect_set("item").alias("items"))
            .select("run", "items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame,
                       window: int = WINDOW_WORDS) -> DataFrame:
    """Per doc_id: n_words, n_hit (words inside a benchmark window), n_items, items (ids as
    sorted strings) and contaminated (at least a twentieth of the words are hit).

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. A null or empty text has no words and is clean. Rows that repeat a doc_id and its
    text count as one document, different texts with one doc_id as several. An empty benchmark
    leaves every document clean.
    """
    found = contaminated_texts(docs, benchmark, window)
    return found.select("doc.doc_id", *found.columns[1:])


def contaminated_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The findings per ``doc``, a doc_id and a digest of its text."""
    windows = benchmark_windows(benchmark, window)
    sizes = {r["size"]: r["count"] for r in
             windows.groupBy(F.size("run").alias("size")).count().collect()}
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    keys = windows.select(F.explode(F.expr(
        "transform(sequence(0, size(run) - int((size(run) + 1) div 2)), "
        "i -> xxhash64(slice(run, i + 1, int((size(run) + 1) div 2)), size(run)))")).alias("hash")).distinct()
    blocks = ", ".join(block_hashes("words", s) for s in sorted(sizes)) or \
        "cast(array() as array<struct<size:int,at:int,hash:bigint>>)"
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")
    split = texts.select("doc", normal_words(F.col("text")).alias("words"))
    possible = (split.select("doc", F.explode(F.expr(f"concat({blocks})")).alias("block"))
                .select("doc", "block.size", "block.at", "block.hash")
                .join(F.broadcast(keys) if small else keys, "hash", "left_semi")
                .groupBy("doc").agg(F.collect_set(F.struct("size", "at")).alias("blocks")))
    # Only documents with possible hits are read again, to compare every window that holds
    # such a block word for word. The join moves whole texts, as lists of words are twice as large.
    runs = (texts.join(possible, "doc").select("doc", "blocks", normal_words(F.col("text")).alias("words"))
            .select("doc", "words", F.explode(F.expr("""array_distinct(flatten(transform(blocks,
                b -> transform(sequence(greatest(b.at + int((b.size + 1) div 2) - b.size, 0),
                                        least(b.at, size(words) - b.size)),
                               f -> struct(f as first, b.size as size)))))""")).alias("w"))
            .select("doc", "w.first", F.expr("slice(words, w.first + 1, w.size)").alias("run")))
    listed = windows.select("run", "items")
    hits = (runs.join(F.broadcast(listed) if small else listed, "run")
            .groupBy("doc").agg(
                F.sort_array(F.collect_set(F.expr("struct(first, first + size(run) as end)"))).alias("spans"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    counted = split.select("doc", F.size("words").cast("long").alias("n_words")).groupBy("doc").agg(
        F.max("n_words").alias("n_words"))
    found = counted.join(hits, "doc", "left").select(
        "doc", "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<first:int,end:int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))
    covered = """aggregate(spans, struct(0L as n, 0L as upto), (a, s) -> struct(
        a.n + greatest(s.end - greatest(s.first, a.upto), 0L) as n,
        greatest(a.upto, s.end) as upto), a -> a.n)"""
    return (found.select("doc", "n_words", F.expr(covered).alias("n_hit"),
                         F.size("items").cast("long").alias("n_items"), "items")
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that repeat the benchmark; clean ones stay as they are,
    also where another text with their doc_id goes."""
    dirty = contaminated_texts(docs, benchmark).where("contaminated").select("doc")
    return docs.join(dirty, F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("version"))
                     .eqNullSafe(dirty["doc"]), "left_anti")
