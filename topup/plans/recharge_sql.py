"""Reference SQL (DuckDB dialect) for the recharge queries, over views named as the tables.

Each constant states, independently of the Spark plans, what one query
returns; the tests run both and compare. The shared steps are common table
expressions: ``records`` (each record once), ``fields`` (the six JSON
fields), ``classified`` (status and reason) and ``facts``.
"""

from __future__ import annotations

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_BASE = r"""
records AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", key, value
    FROM recharge_messages WHERE topic = 'recharge'
),
decoded AS (
    SELECT *,
        CASE WHEN value IS NULL OR NOT json_valid(value) THEN true
             WHEN json_type(value) <> 'OBJECT' THEN true
             ELSE false END AS malformed
    FROM records
),
fields AS (
    SELECT "partition", "offset", "timestamp", value, malformed,
        CASE WHEN NOT malformed THEN json_extract_string(value, '$.requestId') END AS requestId,
        CASE WHEN NOT malformed THEN json_extract_string(value, '$.serviceName') END AS serviceName,
        CASE WHEN NOT malformed THEN json_extract_string(value, '$.bussinessRst') END AS bussinessRst,
        CASE WHEN NOT malformed THEN json_extract_string(value, '$.chargefee') END AS chargefee,
        CASE WHEN NOT malformed THEN json_extract_string(value, '$.receiveNotifyTime') END
            AS receiveNotifyTime,
        CASE WHEN NOT malformed THEN json_extract_string(value, '$.provinceCode') END AS provinceCode
    FROM decoded
),
parsed AS (
    SELECT *,
        coalesce(@SERVICE_MATCH@, false) AS is_service,
        CASE WHEN regexp_matches(requestId, '^[0-9]{17}')
             THEN try_strptime(substr(requestId, 1, 17), '%Y%m%d%H%M%S%g') END AS event_ts,
        CASE WHEN regexp_full_match(receiveNotifyTime, '[0-9]{17}')
             THEN try_strptime(receiveNotifyTime, '%Y%m%d%H%M%S%g') END AS notify_ts,
        CASE WHEN regexp_full_match(chargefee, '-?[0-9]+(\.[0-9]+)?')
             THEN try_cast(chargefee AS DECIMAL(18, 2)) END AS fee,
        coalesce(bussinessRst = '0000', false) AS ok
    FROM fields
),
reasoned AS (
    SELECT *,
        CASE WHEN malformed THEN 'malformed_json'
             WHEN serviceName IS NULL THEN 'missing_service'
             WHEN NOT is_service THEN NULL
             WHEN bussinessRst IS NULL THEN 'missing_result'
             WHEN event_ts IS NULL THEN 'bad_request_id'
             WHEN NOT ok THEN NULL
             WHEN fee IS NULL THEN 'bad_fee'
             WHEN notify_ts IS NULL THEN 'bad_notify_time' END AS reason
    FROM parsed
),
classified AS (
    SELECT *,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN is_service THEN 'fact' ELSE 'other' END AS status
    FROM reasoned
),
fact_rows AS (
    SELECT "partition", "offset", "timestamp", requestId,
        substr(requestId, 1, 8) AS day, substr(requestId, 9, 2) AS hour,
        substr(requestId, 11, 2) AS minute, substr(requestId, 1, 17) AS stamp,
        provinceCode AS province_code, event_ts AS event_time, notify_ts AS notify_time,
        CAST(ok AS BIGINT) AS success,
        CAST(CASE WHEN ok THEN fee ELSE 0 END AS DECIMAL(18, 2)) AS amount,
        CAST(CASE WHEN ok THEN epoch_ms(notify_ts) - epoch_ms(event_ts) ELSE 0 END AS BIGINT)
            AS latency_ms
    FROM classified WHERE status = 'fact'
),
facts AS (
    SELECT "partition", "offset", day, hour, minute, province_code, event_time,
           success, amount, latency_ms
    FROM fact_rows
),
provinces_dim AS (
    SELECT CAST(province_code AS VARCHAR) AS province_code, CAST(province AS VARCHAR) AS province
    FROM provinces
),
text_dim AS (
    SELECT DISTINCT split_part(l, ' ', 1) AS province_code, split_part(l, ' ', 2) AS province
    FROM (SELECT regexp_replace(value, '[\r ]+$', '') AS l FROM province_lines)
    WHERE l <> ''
)"""


def _with(ignore_case: bool = False) -> str:
    match = (f"translate(serviceName, '{_ASCII_UPPER}', '{_ASCII_UPPER.lower()}')"
             " = 'rechargenotifyreq'" if ignore_case else "serviceName = 'reChargeNotifyReq'")
    return "WITH " + _BASE.replace("@SERVICE_MATCH@", match)


_EXACT = _with(False)
_NOCASE = _with(True)

RECHARGE_FACTS = _EXACT + "\nSELECT * FROM facts"

REJECTED_MESSAGES = _EXACT + """
SELECT "partition", "offset", reason, value FROM classified WHERE status = 'rejected'"""

DECODE_LOG = _EXACT + """
SELECT "partition", "offset", requestId, serviceName, bussinessRst, chargefee,
       receiveNotifyTime, provinceCode, malformed
FROM fields"""

FILTER_SERVICE = _EXACT + """
SELECT "partition", "offset", serviceName FROM fields WHERE serviceName = 'reChargeNotifyReq'"""

FILTER_SERVICE_NOCASE = _NOCASE + """
SELECT "partition", "offset", serviceName FROM parsed WHERE is_service"""

FILTER_SUCCESS = _EXACT + """
SELECT "partition", "offset", requestId FROM fact_rows WHERE success = 1"""

SUCCESS_MEASURES = _EXACT + """
SELECT "partition", "offset", success, amount, latency_ms FROM facts"""

TIME_BUCKETS = _EXACT + """
SELECT "partition", "offset", day, hour, minute, stamp FROM fact_rows"""

EVENT_TIMES = _EXACT + """
SELECT "partition", "offset", event_time, notify_time FROM fact_rows"""

ORDER_LATENCY = _EXACT + """
SELECT "partition", "offset", latency_ms FROM facts WHERE success = 1"""

_DAILY = """
daily AS (
    SELECT day, count(*) AS total, CAST(sum(success) AS BIGINT) AS success,
           CAST(sum(amount) AS DECIMAL(18, 2)) AS amount,
           CAST(sum(latency_ms) AS BIGINT) AS latency_ms
    FROM facts GROUP BY day
)"""

KPI_DAILY = _EXACT + "," + _DAILY + "\nSELECT * FROM daily"

KPI_HOURLY = _EXACT + """
SELECT day, hour, count(*) AS total, CAST(sum(success) AS BIGINT) AS success
FROM facts GROUP BY day, hour"""

KPI_MINUTE = _EXACT + """
SELECT day, hour, minute, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(amount) AS DECIMAL(18, 2)) AS amount
FROM facts GROUP BY day, hour, minute"""

_PROVINCE_DAILY = """
province_daily AS (
    SELECT a.day, a.province_code, p.province, a.total, a.success
    FROM (SELECT day, province_code, count(*) AS total, CAST(sum(success) AS BIGINT) AS success
          FROM facts GROUP BY day, province_code) a
    LEFT JOIN provinces_dim p ON a.province_code = p.province_code
)"""

KPI_PROVINCE_DAILY = _EXACT + "," + _PROVINCE_DAILY + "\nSELECT * FROM province_daily"

_ALL_GRAINS = """
all_grains AS (
    SELECT 'day' AS grain, day, NULL AS hour, NULL AS minute, NULL AS province_code,
           NULL AS province, count(*) AS total, CAST(sum(success) AS BIGINT) AS success,
           CAST(sum(amount) AS DECIMAL(18, 2)) AS amount, CAST(sum(latency_ms) AS BIGINT) AS latency_ms
    FROM facts GROUP BY day
    UNION ALL
    SELECT 'hour', day, hour, NULL, NULL, NULL, count(*), CAST(sum(success) AS BIGINT), NULL, NULL
    FROM facts GROUP BY day, hour
    UNION ALL
    SELECT 'minute', day, hour, minute, NULL, NULL, NULL, CAST(sum(success) AS BIGINT),
           CAST(sum(amount) AS DECIMAL(18, 2)), NULL
    FROM facts GROUP BY day, hour, minute
    UNION ALL
    SELECT 'province', day, NULL, NULL, province_code, province, total, success, NULL, NULL
    FROM province_daily
)"""

KPI_ALL_GRAINS = _EXACT + "," + _PROVINCE_DAILY + "," + _ALL_GRAINS + "\nSELECT * FROM all_grains"

_KEY_LAYOUT = """
named_pro AS (
    SELECT day, province, sum(total) AS total, sum(success) AS success
    FROM province_daily WHERE province IS NOT NULL GROUP BY day, province
),
layout AS (
    SELECT 'rc:day:' || day AS key, 'total' AS field, CAST(total AS VARCHAR) AS value,
           'count' AS kind FROM all_grains WHERE grain = 'day'
    UNION ALL SELECT 'rc:day:' || day, 'success', CAST(success AS VARCHAR), 'count'
              FROM all_grains WHERE grain = 'day'
    UNION ALL SELECT 'rc:day:' || day, 'money', CAST(amount AS VARCHAR), 'money'
              FROM all_grains WHERE grain = 'day'
    UNION ALL SELECT 'rc:day:' || day, 'time', CAST(latency_ms AS VARCHAR), 'count'
              FROM all_grains WHERE grain = 'day'
    UNION ALL SELECT 'rc:hour:' || day, 'total-' || hour, CAST(total AS VARCHAR), 'count'
              FROM all_grains WHERE grain = 'hour'
    UNION ALL SELECT 'rc:hour:' || day, 'success-' || hour, CAST(success AS VARCHAR), 'count'
              FROM all_grains WHERE grain = 'hour'
    UNION ALL SELECT 'rc:minute:' || day, 'money-' || hour || minute, CAST(amount AS VARCHAR),
                     'money' FROM all_grains WHERE grain = 'minute'
    UNION ALL SELECT 'rc:minute:' || day, 'success-' || hour || minute,
                     CAST(success AS VARCHAR), 'count' FROM all_grains WHERE grain = 'minute'
    UNION ALL SELECT 'rc:pro-total:' || day, province, CAST(total AS VARCHAR), 'count'
              FROM named_pro
    UNION ALL SELECT 'rc:pro-success:' || day, province, CAST(success AS VARCHAR), 'count'
              FROM named_pro
)"""

_LAYOUT_WITH = _EXACT + "," + _PROVINCE_DAILY + "," + _ALL_GRAINS + "," + _KEY_LAYOUT

KPI_KEY_LAYOUT = _LAYOUT_WITH + "\nSELECT key, field, value FROM layout"

SINK_COUNTERS = _LAYOUT_WITH + """
SELECT key, field, CAST(value AS BIGINT) AS value FROM layout WHERE kind = 'count'"""

SINK_AMOUNTS = _LAYOUT_WITH + """
SELECT key, field, CAST(value AS DECIMAL(18, 2)) AS value FROM layout WHERE kind = 'money'"""

SINK_LEADERBOARD = _LAYOUT_WITH + """
SELECT 'rc:pro-total-zsort' || day AS key, province AS member, CAST(total AS DOUBLE) AS score
FROM named_pro
UNION ALL
SELECT 'rc:pro-success-zsort' || day, province, CAST(success AS DOUBLE) FROM named_pro"""

DAILY_ORDERS = _EXACT + "\nSELECT day, count(*) AS total FROM facts GROUP BY day"

DAILY_SUCCESSES = _EXACT + """
SELECT day, count(*) AS success FROM facts WHERE success = 1 GROUP BY day"""

DAILY_AMOUNT = _EXACT + """
SELECT day, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount FROM facts WHERE success = 1 GROUP BY day"""

DAILY_LATENCY = _EXACT + """
SELECT day, CAST(sum(latency_ms) AS BIGINT) AS latency_ms FROM facts WHERE success = 1
GROUP BY day"""

DAILY_SUCCESS_RATE = _EXACT + "," + _DAILY + """
SELECT day, CAST(success AS DOUBLE) / total AS success_rate FROM daily"""

DAILY_AVG_LATENCY = _EXACT + "," + _DAILY + """
SELECT day, CASE WHEN success > 0 THEN CAST(latency_ms AS DOUBLE) / success END AS avg_latency_ms
FROM daily"""

DAILY_REPORT = _EXACT + "," + _DAILY + """
SELECT *, CAST(success AS DOUBLE) / total AS success_rate,
       CASE WHEN success > 0 THEN CAST(latency_ms AS DOUBLE) / success END AS avg_latency_ms
FROM daily"""

HOURLY_ORDERS = _EXACT + """
SELECT day || hour AS hour_key, count(*) AS total FROM facts GROUP BY day || hour"""

HOURLY_SUCCESSES = _EXACT + """
SELECT day || hour AS hour_key, count(*) AS success FROM facts WHERE success = 1
GROUP BY day || hour"""

HOURLY_SUCCESS_RATE = _EXACT + """
SELECT day || hour AS hour_key, CAST(sum(success) AS DOUBLE) / count(*) AS success_rate
FROM facts GROUP BY day || hour"""

MINUTE_AMOUNT = _EXACT + """
SELECT day || hour || minute AS minute_key, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount
FROM facts WHERE success = 1 GROUP BY day || hour || minute"""

MINUTE_SUCCESSES = _EXACT + """
SELECT day || hour || minute AS minute_key, count(*) AS success
FROM facts WHERE success = 1 GROUP BY day || hour || minute"""

MINUTES_WITHOUT_SUCCESS = _EXACT + """
SELECT day, hour, minute, count(*) AS total FROM facts GROUP BY day, hour, minute
HAVING max(success) = 0"""

_RATIO = """
ratio AS (
    SELECT 'day' AS grain, day AS bucket, count(*) AS total,
           CAST(sum(success) AS BIGINT) AS success, CAST(sum(amount) AS DECIMAL(18, 2)) AS amount,
           CAST(sum(latency_ms) AS BIGINT) AS latency_ms,
           CAST(sum(success) AS DOUBLE) / count(*) AS success_rate,
           CASE WHEN sum(success) > 0 THEN CAST(sum(latency_ms) AS DOUBLE) / sum(success) END
               AS avg_latency_ms
    FROM facts GROUP BY day
    UNION ALL
    SELECT 'hour', day || hour, count(*), CAST(sum(success) AS BIGINT), NULL, NULL,
           CAST(sum(success) AS DOUBLE) / count(*), NULL
    FROM facts GROUP BY day || hour
    UNION ALL
    SELECT 'minute', day || hour || minute, NULL, CAST(sum(success) AS BIGINT),
           CAST(sum(amount) AS DECIMAL(18, 2)), NULL, NULL, NULL
    FROM facts GROUP BY day || hour || minute HAVING sum(success) > 0
)"""

METRIC_RATIO_TABLE = _EXACT + "," + _RATIO + "\nSELECT * FROM ratio"

SINK_UPSERT = _EXACT + "," + _RATIO + """
SELECT 'rc-rate' AS key, bucket AS field, success_rate AS value FROM ratio WHERE grain = 'day'
UNION ALL
SELECT 'rc-avgtime', bucket, avg_latency_ms FROM ratio
WHERE grain = 'day' AND avg_latency_ms IS NOT NULL
UNION ALL
SELECT 'rchour-rate', bucket, success_rate FROM ratio WHERE grain = 'hour'"""

_NOCASE_JOINED = """
joined AS (
    SELECT f."partition", f."offset", f.day, f.province_code, d.province, f.success
    FROM facts f JOIN text_dim d ON f.province_code = d.province_code
),
scores AS (
    SELECT day, province, count(*) AS total, CAST(sum(success) AS BIGINT) AS success
    FROM joined GROUP BY day, province
),
ranked_days AS (
    SELECT metric, day, province, score,
           CAST(row_number() OVER (PARTITION BY metric
                                   ORDER BY score DESC, day DESC, province DESC) AS INTEGER) AS rank
    FROM (SELECT 'orders' AS metric, day, province, total AS score FROM scores
          UNION ALL SELECT 'successes', day, province, success FROM scores)
)"""

_NOCASE_WITH = _NOCASE + "," + _NOCASE_JOINED

PROVINCE_JOIN = _NOCASE_WITH + "\nSELECT * FROM joined"

PROVINCE_ORDERS = _NOCASE_WITH + "\nSELECT day, province, total FROM scores"

PROVINCE_SUCCESSES = _NOCASE_WITH + "\nSELECT day, province, success FROM scores"

RANK_PROVINCE_DAYS = _NOCASE_WITH + "\nSELECT * FROM ranked_days"

TOP_PROVINCE_DAYS = _NOCASE_WITH + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, day DESC, province DESC) AS INTEGER) AS rank,
       day, province, total
FROM scores ORDER BY total DESC, day DESC, province DESC LIMIT 10"""

PROVINCE_LOOKUP = _EXACT + """
SELECT f."partition", f."offset", f.province_code, p.province
FROM facts f LEFT JOIN provinces_dim p ON f.province_code = p.province_code"""

PROVINCE_DAILY_SUCCESS_RATE = _EXACT + "," + _PROVINCE_DAILY + """
SELECT *, CAST(success AS DOUBLE) / total AS success_rate FROM province_daily"""

PROVINCE_RATE_OUTLIERS = _EXACT + "," + _PROVINCE_DAILY + """,
with_day AS (
    SELECT *, CAST(sum(total) OVER d AS HUGEINT) AS n, CAST(sum(success) OVER d AS HUGEINT) AS s
    FROM province_daily WINDOW d AS (PARTITION BY day))
SELECT day, province_code, province, total, success, CAST(success AS DOUBLE) / total AS success_rate,
       CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS day_rate
FROM with_day
WHERE s * total > success * n
  AND (s * total - success * n) * (s * total - success * n) > 9 * s * (n - s) * total"""

UNKNOWN_PROVINCE_CODES = _EXACT + """
SELECT province_code, count(*) AS total, count(DISTINCT day) AS days
FROM facts f
WHERE NOT EXISTS (SELECT 1 FROM provinces_dim p WHERE p.province_code = f.province_code)
GROUP BY province_code"""

RANK_PROVINCES_BY_ORDERS = _EXACT + "," + _PROVINCE_DAILY + """
SELECT day, province, total,
       CAST(row_number() OVER (PARTITION BY day ORDER BY total DESC, province DESC) AS INTEGER)
           AS rank
FROM province_daily WHERE province IS NOT NULL"""

RANK_PROVINCES_BY_SUCCESSES = _EXACT + "," + _PROVINCE_DAILY + """
SELECT day, province, success,
       CAST(row_number() OVER (PARTITION BY day ORDER BY success DESC, province DESC) AS INTEGER)
           AS rank
FROM province_daily WHERE province IS NOT NULL"""

INTAKE_RECONCILIATION = _EXACT + """
SELECT "partition", count(*) AS records,
       CAST(sum(CASE WHEN status = 'fact' THEN 1 ELSE 0 END) AS BIGINT) AS facts,
       CAST(sum(CASE WHEN status = 'rejected' THEN 1 ELSE 0 END) AS BIGINT) AS rejected,
       CAST(sum(CASE WHEN status = 'other' THEN 1 ELSE 0 END) AS BIGINT) AS other_services
FROM classified GROUP BY "partition\""""

KPI_CONSISTENCY_CHECK = _EXACT + "," + _DAILY + """,
h AS (SELECT day, sum(total) AS t, sum(success) AS s
      FROM (SELECT day, hour, count(*) AS total, sum(success) AS success
            FROM facts GROUP BY day, hour) GROUP BY day),
m AS (SELECT day, sum(success) AS s, sum(amount) AS a
      FROM (SELECT day, hour, minute, sum(success) AS success, sum(amount) AS amount
            FROM facts GROUP BY day, hour, minute) GROUP BY day),
p AS (SELECT day, sum(total) AS t, sum(success) AS s
      FROM (SELECT day, province_code, count(*) AS total, sum(success) AS success
            FROM facts GROUP BY day, province_code) GROUP BY day)
SELECT d.day,
       coalesce(h.t = d.total AND h.s = d.success, false) AS hours_match,
       coalesce(m.s = d.success AND m.a = d.amount, false) AS minutes_match,
       coalesce(p.t = d.total AND p.s = d.success, false) AS provinces_match,
       coalesce(d.success >= 0 AND d.success <= d.total, false) AS bounded_ok
FROM daily d JOIN h USING (day) JOIN m USING (day) JOIN p USING (day)"""

DUPLICATE_REQUESTS = _EXACT + """
SELECT requestId, count(*) AS copies FROM fact_rows GROUP BY requestId HAVING count(*) > 1"""

OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM recharge_messages),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_from, nxt AS gap_until
FROM n WHERE nxt > "offset" + 1"""

LATE_ARRIVALS = _EXACT + """,
d AS (SELECT day, CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000) AS BIGINT)
             AS delay FROM fact_rows)
SELECT day, count(*) AS total, CAST(sum(CASE WHEN delay > 3600000 THEN 1 ELSE 0 END) AS BIGINT)
       AS late, max(delay) AS max_delay_ms
FROM d GROUP BY day"""

NEGATIVE_LATENCY_ORDERS = _EXACT + """
SELECT "partition", "offset", day, latency_ms FROM facts WHERE success = 1 AND latency_ms < 0"""

QUARANTINE_SUMMARY = _EXACT + """
SELECT CASE WHEN event_ts IS NOT NULL THEN substr(requestId, 1, 8) END AS day, reason,
       count(*) AS rejected
FROM classified WHERE status = 'rejected' GROUP BY ALL"""

COPY_REPORT = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS n
           FROM recharge_messages GROUP BY topic, "partition", "offset")
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS landed_rows, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS copy_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets,
       min("offset") FILTER (WHERE n > 1) AS first_repeated_offset,
       max("offset") FILTER (WHERE n > 1) AS last_repeated_offset
FROM o GROUP BY topic, "partition\""""

RESEND_REPORT = _EXACT + """
SELECT requestId, count(*) AS records, min("timestamp") AS first_arrival,
       max("timestamp") AS last_arrival,
       CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000) AS BIGINT)
           AS resend_delay_ms
FROM fact_rows GROUP BY requestId HAVING count(*) > 1"""

RESULT_CODE_MIX = _EXACT + """,
c AS (SELECT substr(requestId, 1, 8) AS day, bussinessRst AS result_code, count(*) AS total
      FROM classified WHERE status = 'fact' GROUP BY ALL)
SELECT day, result_code, total, CAST(total AS DOUBLE) / sum(total) OVER (PARTITION BY day) AS share
FROM c"""

PROVINCE_HOURLY = _EXACT + """
SELECT f.day, f.hour, f.province_code, p.province, f.total, f.success
FROM (SELECT day, hour, province_code, count(*) AS total, CAST(sum(success) AS BIGINT) AS success
      FROM facts GROUP BY day, hour, province_code) f
LEFT JOIN provinces_dim p ON f.province_code = p.province_code"""

TOPIC_STREAM = """
SELECT DISTINCT ON ("partition", "offset") topic, "partition", "offset", key, value, "timestamp"
FROM recharge_messages WHERE topic = 'recharge'"""

TOPIC_FROM_OFFSETS = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") "partition", "offset", key, value,
                  "timestamp"
           FROM recharge_messages WHERE topic = 'recharge'),
s AS (SELECT "partition", max("offset") AS start FROM start_positions
      WHERE topic = 'recharge' GROUP BY "partition")
SELECT r.* FROM r LEFT JOIN s USING ("partition") WHERE s.start IS NULL OR r."offset" >= s.start"""

DIMENSION_TEXT_SCAN = _EXACT + "\nSELECT * FROM text_dim"

DIMENSION_FROM_MAPPING = _EXACT + "\nSELECT * FROM provinces_dim"

TOPIC_LEDGER = """
WITH landed AS (SELECT topic, "partition", "offset", CAST("timestamp" AS DATE) AS arrival_date FROM recharge_messages),
once AS (SELECT DISTINCT topic, "partition", "offset" FROM landed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS n FROM once),
dates AS (SELECT topic, "partition", arrival_date, count(*) AS landed, count(DISTINCT "offset") AS records,
                 min("offset") AS first_offset, max("offset") AS last_offset
          FROM landed GROUP BY ALL)
SELECT d.*, (d.last_offset - d.first_offset) - (b.n - a.n) AS missing
FROM dates d
JOIN ranked a ON a.topic = d.topic AND a."partition" = d."partition" AND a."offset" = d.first_offset
JOIN ranked b ON b.topic = d.topic AND b."partition" = d."partition" AND b."offset" = d.last_offset"""

BOARD_CHANGES = _EXACT + """,
arrived AS (SELECT f.day, p.province, date_trunc('hour', f."timestamp") + INTERVAL 1 HOUR AS as_of
            FROM fact_rows f JOIN provinces p ON p.province_code = f.province_code),
boards AS (SELECT h.day, h.as_of, a.province, count(*) AS total
           FROM (SELECT DISTINCT day, as_of FROM arrived) h
           JOIN arrived a ON a.day = h.day AND a.as_of <= h.as_of GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day, as_of ORDER BY total DESC, province DESC) AS rank FROM boards),
compared AS (SELECT *, lag(rank) OVER (PARTITION BY day, province ORDER BY as_of) AS previous_rank FROM ranked)
SELECT day, as_of, province, total, rank, previous_rank FROM compared WHERE rank IS DISTINCT FROM previous_rank"""

ORDER_STATES = _EXACT + """,
sent AS (SELECT f.*, c.bussinessRst AS result_code FROM fact_rows f JOIN classified c USING ("partition", "offset")),
newest AS (SELECT DISTINCT ON (requestId) requestId, result_code, success, amount, province_code FROM sent
           ORDER BY requestId, "timestamp" DESC, "partition" DESC, "offset" DESC),
seen AS (SELECT requestId, count(*) AS notifications, min("timestamp") AS first_seen, max("timestamp") AS last_seen
         FROM sent GROUP BY requestId)
SELECT * FROM newest JOIN seen USING (requestId)"""

DAILY_SETTLEMENT = _EXACT + """,
paid AS (SELECT *, row_number() OVER (PARTITION BY requestId ORDER BY "timestamp", "partition", "offset") AS n,
                sum(amount) OVER (PARTITION BY requestId) AS charged_and_repeated
         FROM fact_rows WHERE success = 1)
SELECT f.day, f.province_code, any_value(p.province) AS province, count(*) AS requests, sum(f.amount) AS amount,
       sum(f.charged_and_repeated - f.amount) AS repeat_amount
FROM paid f LEFT JOIN provinces_dim p ON p.province_code = f.province_code
WHERE f.n = 1 GROUP BY f.day, f.province_code"""

KPI_REVISIONS = _EXACT + """,
arrived AS (SELECT day, CAST("timestamp" AS DATE) AS as_of, success, amount FROM fact_rows),
dates AS (SELECT DISTINCT day, as_of FROM arrived),
final AS (SELECT day, count(*) AS total FROM arrived GROUP BY day)
SELECT d.day, d.as_of, count(*) AS total, CAST(sum(a.success) AS BIGINT) AS success, sum(a.amount) AS amount,
       count(*) / any_value(f.total) AS completeness
FROM dates d JOIN arrived a ON a.day = d.day AND a.as_of <= d.as_of JOIN final f ON f.day = d.day
GROUP BY d.day, d.as_of"""

CONSUMER_LAG = """
WITH once AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM recharge_messages),
held AS (SELECT topic, "partition", min("offset") AS first_offset FROM once GROUP BY ALL),
saved AS (SELECT topic, "partition", max("offset") AS saved_offset FROM start_positions GROUP BY ALL),
starts AS (SELECT h.*, s.saved_offset, greatest(h.first_offset, coalesce(s.saved_offset, h.first_offset)) AS start_offset
           FROM held h LEFT JOIN saved s ON s.topic = h.topic AND s."partition" = h."partition")
SELECT s.topic, s."partition", s.saved_offset, s.start_offset,
       greatest(s.first_offset - coalesce(s.saved_offset, s.first_offset), 0) AS lost,
       count(o."offset") AS unread, min(o."timestamp") AS oldest_unread
FROM starts s LEFT JOIN once o ON o.topic = s.topic AND o."partition" = s."partition" AND o."offset" >= s.start_offset
GROUP BY s.topic, s."partition", s.saved_offset, s.start_offset, s.first_offset"""

FAILURE_DRIVERS = _EXACT + """,
sent AS (SELECT f.day, f.success, f.province_code, json_extract_string(c.value, '$.gatewayId') AS gateway,
                json_extract_string(c.value, '$.channelCode') AS channel
         FROM fact_rows f JOIN classified c USING ("partition", "offset")),
long AS (SELECT day, success, 'gatewayId' AS attribute, gateway AS value FROM sent
         UNION ALL SELECT day, success, 'channelCode', channel FROM sent
         UNION ALL SELECT day, success, 'provinceCode', province_code FROM sent),
days AS (SELECT day, avg(1 - success) AS rate FROM sent GROUP BY day)
SELECT l.day, attribute, value, count(*) AS total, CAST(sum(1 - success) AS BIGINT) AS failures,
       avg(1 - success) AS failure_rate, avg(1 - success) / nullif(any_value(d.rate), 0) AS lift
FROM long l JOIN days d ON d.day = l.day GROUP BY l.day, attribute, value"""

PROVINCE_OUTAGES = _EXACT + """,
placed AS (SELECT *, coalesce(sum(success) OVER (PARTITION BY province_code ORDER BY event_time, "partition", "offset"
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
           FROM facts),
runs AS (SELECT province_code, arg_min("partition", (event_time, "partition", "offset")) FILTER (success = 0) AS "partition",
                arg_min("offset", (event_time, "partition", "offset")) FILTER (success = 0) AS "offset",
                count(*) FILTER (success = 0) AS failures, min(event_time) FILTER (success = 0) AS started_at,
                max(event_time) FILTER (success = 0) AS last_failure_at, max(event_time) FILTER (success = 1) AS recovered_at
         FROM placed GROUP BY province_code, run)
SELECT r."partition", r."offset", r.province_code, p.province, failures, started_at, last_failure_at, recovered_at
FROM runs r LEFT JOIN provinces_dim p ON p.province_code = r.province_code WHERE failures >= 5"""

MISSING_TRAFFIC = _EXACT + """,
hours AS (SELECT strptime(day, '%Y%m%d')::DATE AS date, hour, province_code, count(*) AS n FROM facts GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(date) + INTERVAL 7 DAY, max(date)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM hours),
before AS (SELECT d.date, h.hour, h.province_code, sum(h.n) AS n FROM days d
           JOIN hours h ON h.date < d.date AND h.date >= d.date - 7 GROUP BY ALL)
SELECT strftime(b.date, '%Y%m%d') AS day, b.hour, b.province_code, p.province, coalesce(h.n, 0) AS total, b.n / 7 AS usual,
       b.n > 7 * coalesce(h.n, 0) AND (b.n - 7 * coalesce(h.n, 0)) ** 2 > 63 * b.n AS low
FROM before b LEFT JOIN hours h ON h.date = b.date AND h.hour = b.hour AND h.province_code IS NOT DISTINCT FROM b.province_code
LEFT JOIN provinces_dim p ON p.province_code = b.province_code"""

PEAK_ORDERS_IN_FLIGHT = _EXACT + """,
orders AS (SELECT DISTINCT requestId, event_time, notify_time FROM fact_rows WHERE notify_time > event_time),
changes AS (SELECT event_time AS moment, 1 AS change FROM orders UNION ALL SELECT notify_time, -1 FROM orders),
moments AS (SELECT moment, sum(change) AS change, max(change) AS begun FROM changes GROUP BY moment),
load AS (SELECT moment, begun, sum(change) OVER (ORDER BY moment) AS n FROM moments)
SELECT strftime(moment, '%Y%m%d') AS day, CAST(max(n) AS BIGINT) AS peak, arg_min(moment, (-n, moment)) AS peak_at
FROM load WHERE begun = 1 GROUP BY 1"""
