"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

The tests run each statement over the same tables, registered as views named
card_feed, wallet_feed, total_requests and count_requests, and compare the rows
with the Spark query.  The statements restate the rules directly (for example a
prefix maximum over seq for lateness) rather than the distributed forms the
Spark plans use.  Timestamps are naive UTC.
"""

from __future__ import annotations

# Every feed row: source, envelope, payload label, and the unified fields of
# rows labelled ok.
CLASSIFIED_ROWS = r"""
raw AS (
    SELECT 'card' AS source, seq, key, value, make_timestamp(epoch_us(record_ts)) AS record_ts, topic_partition
    FROM card_feed
    UNION ALL
    SELECT 'gpay' AS source, seq, key, value, make_timestamp(epoch_us(record_ts)) AS record_ts, topic_partition
    FROM wallet_feed
),
parsed AS (
    SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                   THEN value::JSON END AS j
    FROM raw
),
typed AS (
    SELECT *,
        json_type(j, '$.amount') AS amount_t,
        j ->> '$.amount' AS amount_s,
        json_type(j, '$.timestamp') AS ts_t,
        j ->> '$.timestamp' AS ts_s,
        regexp_extract(value, '"timestamp"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) AS ts_num
    FROM parsed
),
timed AS (
    SELECT *,
        CASE WHEN ts_t = 'VARCHAR'
                  AND regexp_full_match(ts_s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
             THEN try_cast(regexp_replace(regexp_replace(ts_s, '(\.[0-9]{6})[0-9]+Z$', '\1Z'), 'Z$', '') AS TIMESTAMP)
             WHEN ts_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN make_timestamp(floor(try_cast(ts_num AS DECIMAL(38, 9)) * 1000000)::BIGINT)
        END AS ts_val,
        CASE WHEN source = 'card' THEN
            coalesce(json_type(j, '$.transactionId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.userId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.status'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.cardNumber'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.cardHolderName'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.cardNetwork'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.expiryDate'), 'NULL') IN ('NULL', 'VARCHAR')
        ELSE
            coalesce(json_type(j, '$.transactionId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.userId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.status'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.upiId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.deviceId'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, '$.gpayReferenceId'), 'NULL') IN ('NULL', 'VARCHAR')
        END AS text_ok
    FROM typed
),
classified AS (
    SELECT source, seq, key, value, record_ts, topic_partition,
        CASE WHEN value IS NULL OR value = '' OR value = 'null' THEN 'empty'
             WHEN j IS NOT NULL
                  AND (amount_t IS NULL OR amount_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR (amount_t = 'VARCHAR' AND regexp_full_match(amount_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
                  AND (ts_t IS NULL OR ts_t = 'NULL' OR ts_val IS NOT NULL)
                  AND text_ok
             THEN 'ok' ELSE 'malformed' END AS label,
        j ->> '$.transactionId' AS transactionId,
        j ->> '$.userId' AS userId,
        CASE WHEN amount_t IS NULL THEN 0.0 ELSE try_cast(amount_s AS DOUBLE) END AS amount,
        j ->> '$.status' AS status,
        j ->> '$.cardNumber' AS cardNumber,
        j ->> '$.cardHolderName' AS cardHolderName,
        j ->> '$.cardNetwork' AS cardNetwork,
        j ->> '$.expiryDate' AS expiryDate,
        j ->> '$.upiId' AS upiId,
        j ->> '$.deviceId' AS deviceId,
        j ->> '$.gpayReferenceId' AS gpayReferenceId,
        ts_val AS "timestamp",
        CASE WHEN source = 'card' THEN 'CARD' ELSE 'GPAY' END AS paymentMethod,
        CASE WHEN source = 'card' THEN j ->> '$.cardNumber' ELSE j ->> '$.upiId' END AS paymentReference,
        CASE WHEN source = 'card' THEN j ->> '$.cardNetwork' ELSE j ->> '$.gpayReferenceId' END AS paymentDetail
    FROM timed
),
valid AS (
    SELECT *, coalesce(status = 'FAILED', false) AS failed,
        make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 60000000) AS windowStart
    FROM classified WHERE label = 'ok'
),
accepted AS (SELECT * FROM valid WHERE NOT failed),
flagged AS (
    SELECT *, coalesce(max(record_ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       >= windowStart + INTERVAL 1 MINUTE, false) AS late
    FROM accepted
),
counts AS (
    SELECT paymentMethod, windowStart, windowStart + INTERVAL 1 MINUTE AS windowEnd, count(*) AS txCount
    FROM flagged WHERE NOT late GROUP BY ALL
)"""

UNIFIED = ("seq, key, record_ts, transactionId, userId, amount, status, paymentMethod, "
           "paymentReference, paymentDetail, \"timestamp\"")


def _with(body: str) -> str:
    return "WITH " + CLASSIFIED_ROWS.strip() + "\n" + body.strip()


JSON_PAYLOAD_CHECK_SQL = _with("SELECT seq, source, label FROM classified")

JSON_DECODE_CARD_SQL = _with("""
SELECT seq, key, record_ts, transactionId, userId, amount, status, cardNumber, cardHolderName,
       cardNetwork, expiryDate, "timestamp"
FROM classified WHERE source = 'card' AND label = 'ok'""")

JSON_DECODE_WALLET_SQL = _with("""
SELECT seq, key, record_ts, transactionId, userId, amount, status, upiId, deviceId,
       gpayReferenceId, "timestamp"
FROM classified WHERE source = 'gpay' AND label = 'ok'""")

NORMALIZE_CARD_SQL = _with(f"SELECT {UNIFIED} FROM valid WHERE source = 'card'")
NORMALIZE_WALLET_SQL = _with(f"SELECT {UNIFIED} FROM valid WHERE source = 'gpay'")
MERGE_TRANSACTIONS_SQL = _with(f"SELECT {UNIFIED} FROM valid")
DEAD_LETTER_OUTPUT_SQL = _with(f"SELECT {UNIFIED} FROM valid WHERE failed")
UNIFIED_OUTPUT_SQL = _with(f"SELECT {UNIFIED} FROM accepted")
CARD_OUTPUT_SQL = _with(f"SELECT {UNIFIED} FROM accepted WHERE paymentMethod = 'CARD'")
WALLET_OUTPUT_SQL = _with(f"SELECT {UNIFIED} FROM accepted WHERE paymentMethod = 'GPAY'")

PAYLOAD_QUARANTINE_SQL = _with(
    "SELECT source, seq, key, value, record_ts, label AS reason FROM classified WHERE label <> 'ok'")

SOURCE_CARD_SQL = "SELECT seq, key, value, make_timestamp(epoch_us(record_ts)) AS record_ts FROM card_feed"
SOURCE_WALLET_SQL = "SELECT seq, key, value, make_timestamp(epoch_us(record_ts)) AS record_ts FROM wallet_feed"

SPLIT_BY_STATUS_SQL = _with("""
SELECT seq, paymentMethod, status, CASE WHEN failed THEN 'failed' ELSE 'accepted' END AS branch FROM valid""")

SPLIT_BY_METHOD_SQL = _with("""
SELECT seq, paymentMethod, CASE paymentMethod WHEN 'CARD' THEN 'card' ELSE 'gpay' END AS branch FROM accepted""")

REKEY_BY_METHOD_SQL = _with(
    "SELECT seq, paymentMethod AS key, paymentMethod, amount, record_ts FROM accepted")

ASSIGN_RECORD_TIME_SQL = _with("""
SELECT seq, paymentMethod, record_ts, windowStart, windowStart + INTERVAL 1 MINUTE AS windowEnd FROM accepted""")

LATE_RECORDS_SQL = _with("SELECT seq, paymentMethod, windowStart, late FROM flagged")

TX_COUNT_PER_MINUTE_SQL = _with("SELECT * FROM counts")

BACKFILL_COUNTS_RANGE_SQL = _with("""
SELECT * FROM counts
WHERE windowStart >= TIMESTAMP '2026-03-02 08:00:00' AND windowStart < TIMESTAMP '2026-03-02 14:00:00'""")

LATE_ROW_REPORT_SQL = _with("""
SELECT paymentMethod, windowStart, count(*) AS accepted, count(*) FILTER (WHERE NOT late) AS counted,
       count(*) FILTER (WHERE late) AS late
FROM flagged GROUP BY ALL""")

TOTAL_AMOUNT_BY_METHOD_SQL = _with("""
SELECT paymentMethod, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount FROM accepted GROUP BY ALL""")

TOTAL_AMOUNT_BY_METHOD_CENTS_SQL = _with("""
SELECT paymentMethod, sum(round(amount::DECIMAL(38, 6), 2))::DECIMAL(18, 2) AS totalAmount
FROM accepted GROUP BY ALL""")

RUNNING_TOTAL_BY_METHOD_SQL = _with("""
SELECT seq, paymentMethod, amount,
       (sum(amount::DECIMAL(38, 6)) OVER (PARTITION BY paymentMethod ORDER BY seq
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS runningTotal
FROM accepted""")

RUNNING_COUNT_PER_MINUTE_SQL = _with("""
SELECT seq, paymentMethod, windowStart,
       count(*) OVER (PARTITION BY paymentMethod, windowStart ORDER BY seq
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS runningCount
FROM flagged WHERE NOT late""")

AMOUNT_PER_MINUTE_SQL = _with("""
SELECT paymentMethod, windowStart, count(*) AS txCount, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount
FROM accepted GROUP BY ALL""")

HOURLY_TOTALS_SQL = _with("""
SELECT paymentMethod, make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 3600000000) AS hourStart,
       count(*) AS txCount, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount
FROM accepted GROUP BY ALL""")

FAILURE_RATE_PER_MINUTE_SQL = _with("""
SELECT paymentMethod, windowStart, count(*) FILTER (WHERE failed) AS failed,
       count(*) FILTER (WHERE NOT failed) AS accepted,
       (count(*) FILTER (WHERE failed))::DOUBLE / count(*) AS failedShare
FROM valid GROUP BY ALL""")

USER_MINUTE_ACTIVITY_SQL = _with("""
SELECT paymentMethod, windowStart, count(*) AS txCount, count(DISTINCT userId) AS distinctUsers
FROM accepted GROUP BY ALL""")

ROLLING_TEN_MINUTE_COUNT_SQL = _with("""
SELECT a.paymentMethod, a.windowStart, a.txCount, sum(b.txCount) AS trailingCount
FROM counts a JOIN counts b ON a.paymentMethod = b.paymentMethod
 AND b.windowStart BETWEEN a.windowStart - INTERVAL 9 MINUTE AND a.windowStart
GROUP BY ALL""")

BUSIEST_MINUTES_SQL = _with("""
SELECT paymentMethod, rank, windowStart, txCount FROM (
  SELECT *, row_number() OVER (PARTITION BY paymentMethod ORDER BY txCount DESC, windowStart)::INTEGER AS rank
  FROM counts) WHERE rank <= 5""")

MINUTE_COUNT_GAPS_SQL = _with("""
SELECT m.paymentMethod, g.windowStart
FROM (SELECT paymentMethod, min(windowStart) AS lo, max(windowStart) AS hi FROM counts GROUP BY ALL) m,
     LATERAL (SELECT unnest(generate_series(m.lo, m.hi, INTERVAL 1 MINUTE)) AS windowStart) g
WHERE g.windowStart > m.lo AND g.windowStart < m.hi
  AND NOT EXISTS (SELECT 1 FROM counts c WHERE c.paymentMethod = m.paymentMethod AND c.windowStart = g.windowStart)""")

LOOKUP_TOTAL_AMOUNT_SQL = _with("""
SELECT r.request_id, upper(r.method) AS method, coalesce(t.totalAmount, 0.0) AS totalAmount
FROM total_requests r
LEFT JOIN (SELECT paymentMethod, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount FROM accepted GROUP BY ALL) t
  ON t.paymentMethod = upper(r.method)""")

TOTAL_AMOUNT_AS_OF_SQL = _with("""
SELECT r.request_id, upper(r.method) AS method,
       coalesce(sum(a.amount::DECIMAL(38, 6)), 0)::DOUBLE AS totalAmount
FROM total_requests r
LEFT JOIN accepted a ON a.paymentMethod = upper(r.method)
  AND a.record_ts <= make_timestamp(epoch_us(r.requested_at))
GROUP BY ALL""")

LOOKUP_TX_COUNT_SQL = _with("""
SELECT r.request_id, upper(r.method) AS method, c.windowStart, c.txCount
FROM count_requests r JOIN counts c ON c.paymentMethod = upper(r.method)
 AND c.windowStart BETWEEN make_timestamp(epoch_us(r.as_of)) - to_minutes(r.lookback_minutes::BIGINT)
                       AND make_timestamp(epoch_us(r.as_of))""")

ROUTING_RECONCILIATION_SQL = _with("""
SELECT c.source, count(*) AS rows,
       count(*) FILTER (WHERE c.label = 'empty') AS emptyRows,
       count(*) FILTER (WHERE c.label = 'malformed') AS malformedRows,
       count(*) FILTER (WHERE c.label = 'ok' AND coalesce(c.status = 'FAILED', false)) AS deadLetters,
       count(*) FILTER (WHERE c.label = 'ok' AND NOT coalesce(c.status = 'FAILED', false)) AS accepted,
       (SELECT count(*) FROM flagged f WHERE f.source = c.source AND f.late) AS late,
       (SELECT count(*) FROM flagged f WHERE f.source = c.source AND NOT f.late) AS counted
FROM classified c GROUP BY c.source""")

STATUS_BREAKDOWN_SQL = _with("""
SELECT paymentMethod, status, count(*) AS rows, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount,
       CASE WHEN status = 'FAILED' THEN 'dead_letter' ELSE 'accepted' END AS route
FROM valid GROUP BY ALL""")

TOTAL_AMOUNT_BY_USER_SQL = _with("""
SELECT userId, paymentMethod, count(*) AS txCount, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount
FROM accepted GROUP BY ALL""")

TOP_USERS_BY_AMOUNT_SQL = _with("""
SELECT row_number() OVER (ORDER BY total DESC, userId)::INTEGER AS rank, userId, total::DOUBLE AS totalAmount, txCount
FROM (SELECT userId, sum(amount::DECIMAL(38, 6)) AS total, count(*) AS txCount
      FROM accepted WHERE userId IS NOT NULL GROUP BY ALL)
ORDER BY total DESC, userId LIMIT 10""")

AMOUNT_BY_CARD_NETWORK_SQL = _with("""
SELECT paymentDetail, count(*) AS txCount, sum(amount::DECIMAL(38, 6))::DOUBLE AS totalAmount
FROM accepted WHERE paymentMethod = 'CARD' GROUP BY ALL""")

DUPLICATE_TRANSACTION_IDS_SQL = _with("""
SELECT transactionId, count(DISTINCT (source, seq)) AS deliveries, min(seq) AS firstSeq, max(seq) AS lastSeq
FROM valid WHERE transactionId IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (source, seq)) >= 2""")

REDELIVERED_RECORDS_SQL = """
SELECT source, seq, count(*) AS copies FROM (
  SELECT 'card' AS source, seq FROM card_feed UNION ALL SELECT 'gpay' AS source, seq FROM wallet_feed)
GROUP BY ALL HAVING count(*) > 1"""

FAILED_PAYMENTS_BY_USER_SQL = _with("""
SELECT userId, paymentMethod, count(*) FILTER (WHERE failed) AS failed,
       coalesce(sum(amount::DECIMAL(38, 6)) FILTER (WHERE failed), 0)::DOUBLE AS failedAmount,
       count(*) FILTER (WHERE NOT failed) AS accepted
FROM valid GROUP BY ALL""")

CLOCK_SKEW_BY_METHOD_SQL = _with("""
SELECT paymentMethod, count(*) AS rows,
       min((epoch_us(record_ts) - epoch_us("timestamp")) / 1000.0) AS minSkewMs,
       max((epoch_us(record_ts) - epoch_us("timestamp")) / 1000.0) AS maxSkewMs,
       avg((epoch_us(record_ts) - epoch_us("timestamp")) / 1000.0) AS avgSkewMs
FROM accepted WHERE "timestamp" IS NOT NULL GROUP BY ALL""")

PAYLOAD_DEFECT_SUMMARY_SQL = _with("""
SELECT source, label AS reason, make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 60000000) AS windowStart,
       count(*) AS rows
FROM classified WHERE label <> 'ok' GROUP BY ALL""")

UNIFIED_ARCHIVE_BY_HOUR_SQL = _with(f"""
SELECT {UNIFIED}, make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 3600000000) AS recordHour
FROM accepted""")

JSON_ROUNDTRIP_CHECK_SQL = "SELECT NULL::BIGINT AS seq, NULL::VARCHAR AS field WHERE false"

LATE_SHARE_BY_PARTITION_SQL = _with("""
SELECT source, topic_partition, make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 3600000000) AS hourStart,
       count(*) AS accepted, count(*) FILTER (WHERE late) AS late,
       (count(*) FILTER (WHERE late))::DOUBLE / count(*) AS lateShare
FROM flagged GROUP BY ALL""")

REDELIVERY_SHARE_BY_PARTITION_SQL = """
SELECT source, topic_partition, count(*) AS rows, count(DISTINCT seq) AS records,
       (count(*) - count(DISTINCT seq))::DOUBLE / count(*) AS redeliveredShare
FROM (SELECT 'card' AS source, seq, topic_partition FROM card_feed
      UNION ALL SELECT 'gpay' AS source, seq, topic_partition FROM wallet_feed)
GROUP BY ALL"""

METHOD_MIX_PER_HOUR_SQL = _with("""
SELECT hourStart, paymentMethod, txCount, amt::DOUBLE AS totalAmount,
       txCount / sum(txCount) OVER (PARTITION BY hourStart) AS rowShare,
       (amt / sum(amt) OVER (PARTITION BY hourStart))::DOUBLE AS amountShare
FROM (SELECT make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 3600000000) AS hourStart, paymentMethod,
             count(*) AS txCount, sum(amount::DECIMAL(38, 6)) AS amt
      FROM accepted GROUP BY ALL)""")

# Route and late flag of every feed row, for the batch and stream routing jobs.
ROUTES_SQL = _with("""
SELECT seq, source, route,
       CASE WHEN route IN ('card', 'gpay') THEN coalesce(clock >= windowStart + INTERVAL 1 MINUTE, false) END AS late
FROM (
  SELECT seq, source,
         CASE WHEN label <> 'ok' THEN 'quarantine'
              WHEN status = 'FAILED' THEN 'dead_letter'
              WHEN source = 'card' THEN 'card' ELSE 'gpay' END AS route,
         make_timestamp(epoch_us(record_ts) - epoch_us(record_ts) % 60000000) AS windowStart,
         max(CASE WHEN label = 'ok' AND NOT coalesce(status = 'FAILED', false) THEN record_ts END)
             OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
  FROM classified)""")

LATE_ROWS_SQL = _with("SELECT seq, paymentMethod, windowStart, record_ts FROM flagged WHERE late")

TX_COUNT_REPORT_SQL = _with("""
SELECT r.request_id, upper(r.method) AS method,
       coalesce((SELECT map_from_entries(list(struct_pack(k := strftime(c.windowStart, '%Y-%m-%dT%H:%M:%SZ'),
                                                            v := c.txCount) ORDER BY c.windowStart))
                 FROM counts c
                 WHERE c.paymentMethod = upper(r.method)
                   AND c.windowStart BETWEEN make_timestamp(epoch_us(r.as_of)) - to_minutes(r.lookback_minutes::BIGINT)
                                         AND make_timestamp(epoch_us(r.as_of))),
                MAP {}::MAP(VARCHAR, BIGINT)) AS windows
FROM count_requests r""")

# One row per record: copies share paymentMethod and seq.
_RECORDS = "(SELECT DISTINCT ON (paymentMethod, seq) * FROM valid)"

TRANSACTION_LEDGER_SQL = _with(f"""
SELECT paymentMethod, seq, transactionId, record_ts, userId, amount, status, NOT failed AS settled,
       deliveries, firstSeq
FROM (SELECT *, count(*) OVER same AS deliveries, min(seq) OVER same AS firstSeq, max(seq) OVER same AS lastSeq
      FROM {_RECORDS} WINDOW same AS (
          PARTITION BY paymentMethod, transactionId, CASE WHEN transactionId IS NULL THEN seq END))
WHERE seq = lastSeq""")

OVERCOUNT_BY_METHOD_SQL = _with(f"""
, cents AS (SELECT *, round(amount::DECIMAL(38, 10), 2)::DECIMAL(18, 2) AS cents FROM valid),
records AS (SELECT DISTINCT ON (paymentMethod, seq) * FROM cents),
ranked AS (SELECT *, seq = max(seq) OVER (
        PARTITION BY paymentMethod, transactionId, CASE WHEN transactionId IS NULL THEN seq END) AS current
    FROM records)
SELECT paymentMethod, (SELECT sum(c.cents) FROM cents c WHERE NOT c.failed AND c.paymentMethod = r.paymentMethod),
       coalesce(sum(cents) FILTER (current), 0),
       (SELECT sum(c.cents) FROM cents c WHERE NOT c.failed AND c.paymentMethod = r.paymentMethod) - sum(cents),
       coalesce(sum(cents) FILTER (NOT current), 0)
FROM ranked r WHERE NOT failed GROUP BY paymentMethod""")

DECLINED_PAYMENT_FOLLOWUP_SQL = _with(f"""
, records AS {_RECORDS}
SELECT f.paymentMethod, f.seq, f.userId, f.amount,
       CASE WHEN a.seq IS NULL THEN 'none' WHEN a.paymentMethod = f.paymentMethod THEN 'same_method'
            ELSE 'other_method' END AS outcome,
       a.seq AS nextSeq, a.paymentMethod AS nextMethod, a.amount AS nextAmount,
       (epoch_us(a.record_ts) - epoch_us(f.record_ts)) / 1000 AS waitMs
FROM (SELECT * FROM records WHERE failed) f
ASOF LEFT JOIN (SELECT * FROM records WHERE NOT failed) a ON a.userId = f.userId AND f.seq < a.seq""")

PAYER_VELOCITY_SQL = _with(f"""
, records AS {_RECORDS}
SELECT p.paymentMethod, p.seq, p.userId, count(h.seq) AS priorPayments, count(*) FILTER (h.failed) AS priorFailed,
       coalesce(sum(h.amount) FILTER (NOT h.failed), 0.0) AS priorAmount,
       count(DISTINCT h.paymentReference) AS priorReferences
FROM records p LEFT JOIN records h ON h.userId = p.userId
 AND h.record_ts >= p.record_ts - INTERVAL 10 MINUTE AND h.record_ts < p.record_ts
WHERE p.userId IS NOT NULL GROUP BY ALL""")

PRODUCER_CLOCK_REPORT_SQL = _with("""
, sent AS (
    SELECT f.seq, f.record_ts, f.late, f.windowStart + INTERVAL 1 MINUTE AS windowEnd, p.producer_id,
           make_timestamp(epoch_us(p.appended_at)) AS appended_at,
           coalesce(f.late AND make_timestamp(epoch_us(p.appended_at)) < f.windowStart + INTERVAL 1 MINUTE, false) AS lost
    FROM flagged f LEFT JOIN record_producers p USING (seq)
),
windows AS (SELECT windowEnd, count(*) AS lost FROM sent WHERE lost GROUP BY ALL),
closers AS (
    SELECT w.lost, (SELECT min(s.seq) FROM sent s WHERE s.record_ts >= w.windowEnd) AS seq FROM windows w
),
caused AS (SELECT p.producer_id, sum(lost) AS lossesCaused
           FROM closers LEFT JOIN record_producers p USING (seq) GROUP BY ALL)
SELECT s.producer_id, count(*), count(*) FILTER (late), count(*) FILTER (s.lost),
       coalesce(any_value(c.lossesCaused), 0)::BIGINT, count(*) FILTER (record_ts > appended_at),
       avg(epoch_us(record_ts) - epoch_us(appended_at)) / 1000,
       max(epoch_us(record_ts) - epoch_us(appended_at)) / 1000
FROM sent s LEFT JOIN caused c ON c.producer_id IS NOT DISTINCT FROM s.producer_id GROUP BY s.producer_id""")

DOUBLE_CHARGE_SQL = _with(f"""
, settled AS (
    SELECT * FROM (SELECT *, max(seq) OVER (
            PARTITION BY paymentMethod, transactionId, CASE WHEN transactionId IS NULL THEN seq END) AS lastSeq
        FROM {_RECORDS})
    WHERE seq = lastSeq AND NOT failed AND userId IS NOT NULL AND amount > 0),
pairs AS (
    SELECT b.paymentMethod, b.seq, b.userId, b.amount, b.record_ts,
           max(struct_pack(t := a.record_ts, seq := a.seq, method := a.paymentMethod)) AS original
    FROM settled a JOIN settled b ON a.userId = b.userId AND a.amount = b.amount
         AND (a.record_ts < b.record_ts OR (a.record_ts = b.record_ts AND a.seq < b.seq))
    GROUP BY ALL)
SELECT paymentMethod, seq, userId, amount, original.method, original.seq,
       (epoch_us(record_ts) - epoch_us(original.t)) / 1000
FROM pairs WHERE record_ts - original.t <= INTERVAL 5 MINUTE""")
