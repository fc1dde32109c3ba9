"""Reference SQL (DuckDB dialect) for the text-line and counter-store queries."""

from __future__ import annotations

_TOKENS = """
WITH split_lines AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(value, ' +') THEN CAST([] AS VARCHAR[])
                ELSE string_split(rtrim(value, ' '), ' ') END AS words
    FROM text_lines
),
toks AS (
    SELECT line_id, unnest(range(1, len(words) + 1)) AS pos, unnest(words) AS word
    FROM split_lines
),
counts AS (SELECT word, count(*) AS n FROM toks GROUP BY word)"""

TOKENIZE = _TOKENS + "\nSELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM toks"

WORD_COUNT = _TOKENS + "\nSELECT * FROM counts"

TOP_WORDS = _TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word ASC LIMIT 20"""

TOPIC_PUBLISH = """
SELECT 'lines' AS topic, CAST(((line_id % 3) + 3) % 3 AS INTEGER) AS "partition", '' AS key,
       value, line_id
FROM text_lines"""

LINE_STREAM = "SELECT line_id, value FROM text_lines"

COUNTER_READ = """
SELECT key, field, arg_max(value, batch_id) AS value FROM counter_store GROUP BY key, field"""

COUNTER_STORE_COMPACTION = """
SELECT key, field, value, batch_id, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY key, field
                                 ORDER BY batch_id DESC, written_at DESC) AS rn
    FROM counter_store)
WHERE rn = 1"""

LEADERBOARD_READ = """
WITH latest AS (
    SELECT key, field AS member, CAST(arg_max(value, batch_id) AS DOUBLE) AS score
    FROM counter_store
    WHERE regexp_matches(key, '^.+:pro-(total|success)-zsort[0-9]{8}$')
    GROUP BY key, field
)
SELECT key, member, score,
       CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, member DESC) AS INTEGER)
           AS rank
FROM latest"""

RUNNING_WORD_COUNT = _TOKENS + "\nSELECT 'Streaming-wc' AS key, word, n FROM counts"

TRENDING_WORDS = _TOKENS + """,
daily AS (SELECT CAST(l.received_at AS DATE) AS day, t.word, count(*) AS n
          FROM toks t JOIN text_lines l USING (line_id) WHERE t.word <> '' GROUP BY ALL),
days AS (SELECT day, sum(n) AS n FROM daily GROUP BY day),
totals AS (SELECT d.day, d.n AS all_n, sum(b.n) AS all_before FROM days d
           JOIN days b ON b.day < d.day AND b.day >= d.day - 7 GROUP BY d.day, d.n),
pairs AS (SELECT d.day, d.word, d.n, coalesce(sum(b.n), 0) AS before FROM daily d
          LEFT JOIN daily b ON b.word = d.word AND b.day < d.day AND b.day >= d.day - 7 GROUP BY d.day, d.word, d.n),
expected AS (SELECT p.*, all_n * (n + before) / (all_n + all_before) AS e, all_before * (n + before) / (all_n + all_before) AS f
             FROM pairs p JOIN totals USING (day) WHERE n * all_before > before * all_n),
scored AS (SELECT day, word, n, before,
                  2 * (n * ln(n / e) + CASE WHEN before > 0 THEN before * ln(before / f) ELSE 0 END) AS score FROM expected)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank, word, n,
       CAST(before AS BIGINT) AS before, score
FROM scored QUALIFY rank <= 20"""
