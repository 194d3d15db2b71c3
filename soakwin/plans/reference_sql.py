"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant runs over the tables registered as views under their own names
(topic_messages, soak_runs, dump_lines) and is compared with the Spark job in
the tests. DuckDB's ``//`` truncates toward zero, so window starts are
floored explicitly. Timestamps are rendered in UTC.
"""

# Each landed record once, its payload text, and the strict verdict inputs.
_STRICT = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM topic_messages
),
txt AS (SELECT *, try(decode(value)) AS t FROM rec),
js AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN t END AS jt FROM txt),
typed AS (
  SELECT *,
    CASE WHEN jt IS NOT NULL AND json_type(jt) = 'OBJECT' THEN json_type(jt, '$.time') END AS tt,
    CASE WHEN jt IS NOT NULL AND json_type(jt) = 'OBJECT' THEN json_type(jt, '$.userId') END AS ut
  FROM js
),
ev AS (
  SELECT topic, "partition", "offset", "timestamp",
    TRY_CAST(json_extract_string(jt, '$.userId') AS BIGINT) AS user_id,
    TRY_CAST(json_extract_string(jt, '$.time') AS BIGINT) AS time_ms
  FROM typed
  WHERE tt IN ('BIGINT', 'UBIGINT') AND ut IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(jt, '$.time') AS BIGINT) IS NOT NULL
    AND TRY_CAST(json_extract_string(jt, '$.userId') AS BIGINT) IS NOT NULL
),
kw AS (
  SELECT topic, user_id, time_ms - (((time_ms % 60000) + 60000) % 60000) AS window_start_ms,
         count(*) AS cnt, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
  FROM ev GROUP BY ALL
)
"""

# Properties lines of every run, with their position in the file.
_KV = """
lines AS (
  SELECT topic, run_id, submitted_at,
         rtrim(unnest(string_split(properties, chr(10))), chr(13)) AS line,
         generate_subscripts(string_split(properties, chr(10)), 1) AS pos
  FROM soak_runs
),
kv AS (
  SELECT topic, run_id, submitted_at, pos,
         regexp_extract(line, '^[ \\t\\f]*([^:=\\s]+)[ \\t\\f]*[:=]?[ \\t\\f]*(.*)$', 1) AS name,
         regexp_extract(line, '^[ \\t\\f]*([^:=\\s]+)[ \\t\\f]*[:=]?[ \\t\\f]*(.*)$', 2) AS val
  FROM lines WHERE NOT regexp_matches(line, '^[ \\t\\f]*([#!].*)?$')
)
"""

# Run settings per topic: for each name the last line wins.
_DELAYS = _KV + """,
runs AS (
  SELECT topic, arg_max(run_id, submitted_at) AS run_id FROM soak_runs GROUP BY topic
),
settings AS (
  SELECT r.topic, r.run_id,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsKerPey')) AS BIGINT) AS generators,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsPerKeyPerGenerator')) AS BIGINT)
      AS events_per_key,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'numKeys')) AS BIGINT) AS num_keys_expected,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'timeSliceSize')) AS BIGINT) AS slice_ms
  FROM runs r LEFT JOIN kv k ON k.run_id = r.run_id GROUP BY r.topic, r.run_id
),
delays AS (
  SELECT topic, run_id, generators * events_per_key AS expected_count, num_keys_expected,
         coalesce(slice_ms, 60000) AS delay_ms
  FROM settings
)
"""

# The stream replay: batches are UTC minutes of record timestamp.
_REPLAY = """
evb AS (SELECT *, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS batch FROM ev),
batches AS (
  SELECT r.topic, date_trunc('minute', r."timestamp" AT TIME ZONE 'UTC') AS batch, max(e.time_ms) AS batch_max
  FROM rec r LEFT JOIN ev e USING (topic, "partition", "offset") GROUP BY ALL
),
wm AS (
  SELECT b.topic, b.batch,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY b.topic ORDER BY b.batch
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)
      - coalesce(d.delay_ms, 60000) AS wm_before,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY b.topic), 0), 0)
      - coalesce(d.delay_ms, 60000) AS final_wm
  FROM batches b LEFT JOIN delays d USING (topic)
),
judged AS (
  SELECT e.*, e.time_ms - (((e.time_ms % 60000) + 60000) % 60000) AS window_start_ms,
         w.wm_before AS watermark_ms, w.final_wm
  FROM evb e JOIN wm w USING (topic, batch)
),
closed AS (
  SELECT topic, user_id, window_start_ms, count(*) AS cnt, min(time_ms) AS first_time_ms,
         max(time_ms) AS last_time_ms
  FROM judged WHERE window_start_ms + 60000 > watermark_ms
  GROUP BY topic, user_id, window_start_ms, final_wm
  HAVING window_start_ms + 60000 <= final_wm
)
"""

DECODE_EVENTS_STRICT = f"""WITH {_STRICT}
SELECT topic, "partition", "offset", user_id, time_ms FROM ev"""

KEY_WINDOW_STATS = f"""WITH {_STRICT}
SELECT * FROM kw"""

KEYS_PER_WINDOW = f"""WITH {_STRICT}
SELECT topic, window_start_ms, count(*) AS num_keys FROM kw GROUP BY ALL"""

KEY_BUCKET_COUNTS = f"""WITH {_STRICT}
SELECT topic, user_id, time_ms // 60000 AS bucket, count(*) AS cnt FROM ev GROUP BY ALL"""

WINDOWS_PER_KEY = f"""WITH {_STRICT}
SELECT topic, user_id, count(DISTINCT time_ms // 60000) AS num_windows FROM ev GROUP BY ALL"""

MINUTE_BUCKETS = f"""WITH {_STRICT}
SELECT topic, "partition", "offset", time_ms, time_ms // 60000 AS bucket FROM ev"""

CHECK_OVERFLOW = f"""WITH {_STRICT}
SELECT topic, user_id, window_start_ms, cnt FROM kw WHERE cnt > 4"""

HOT_KEYS = f"""WITH {_STRICT},
c AS (SELECT topic, user_id, count(*) AS events FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY events DESC, user_id) AS rank,
             events / sum(events) OVER (PARTITION BY topic) AS share FROM c)
SELECT topic, rank::INTEGER AS rank, user_id, events, share FROM r WHERE rank <= 10"""

MISSING_WINDOWS = f"""WITH {_STRICT},
span AS (SELECT topic, min(window_start_ms) AS lo, max(window_start_ms) AS hi FROM kw GROUP BY topic),
grid AS (SELECT topic, unnest(range(lo, hi + 1, 60000)) AS window_start_ms FROM span)
SELECT topic, window_start_ms FROM grid
WHERE (topic, window_start_ms) NOT IN (SELECT (topic, window_start_ms) FROM kw)"""

PRODUCER_RETRY_DUPLICATES = """WITH
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM topic_messages)
SELECT a.topic, a."partition", a."offset" FROM rec a JOIN rec b
  ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" = a."offset" - 1
WHERE a.value IS NOT NULL AND a.value = b.value"""

OFFSET_GAPS = """WITH
o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1"""

PRODUCER_GAPS = """WITH
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
        FROM topic_messages),
l AS (SELECT *, (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition"
        ORDER BY "offset")) / 1000.0 AS gap_ms FROM rec)
SELECT topic, "partition", "offset", gap_ms FROM l WHERE gap_ms > 60000"""

INGEST_RATE_PER_MINUTE = """WITH
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
        FROM topic_messages)
SELECT topic, "partition", date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute,
       count(*) AS records, coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, count(*) / 60.0 AS rows_per_sec
FROM rec GROUP BY ALL"""

EVENT_DISORDER_PER_PARTITION = f"""WITH {_STRICT},
l AS (SELECT topic, "partition", time_ms,
        max(time_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM ev),
g AS (SELECT *, greatest(coalesce(prev_max - time_ms, 0), 0) AS lag_ms FROM l)
SELECT topic, "partition", count(*) AS events, count(*) FILTER (WHERE lag_ms > 0) AS disordered,
       max(lag_ms) AS max_lag_ms
FROM g GROUP BY ALL"""

STREAM_KEY_WINDOW_STATS = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY}
SELECT * FROM closed"""

STREAM_KEYS_PER_WINDOW = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY}
SELECT topic, window_start_ms, count(*) AS num_keys FROM closed GROUP BY ALL"""

WATERMARK_LATE_EVENTS = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY}
SELECT topic, "partition", "offset", user_id, time_ms, window_start_ms, watermark_ms
FROM judged WHERE window_start_ms + 60000 <= watermark_ms"""

# The lenient line rule of the offline recount.
_LENIENT = """
dl AS (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM dump_lines),
tr AS (SELECT *, regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t FROM dl),
js AS (SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS jt FROM tr),
mem AS (
  SELECT *, json_type(jt, '$.time') AS tt, json_extract_string(jt, '$.time') AS tv,
            json_type(jt, '$.userId') AS ut, json_extract_string(jt, '$.userId') AS uv
  FROM js WHERE jt IS NOT NULL
),
ok AS (
  SELECT file_path, line_no, TRY_CAST(uv AS BIGINT) AS user_id, TRY_CAST(tv AS BIGINT) AS time_ms FROM mem
  WHERE (tt IN ('BIGINT', 'UBIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(tv, '[+-]?[0-9]+')))
    AND (ut IN ('BIGINT', 'UBIGINT') OR (ut = 'VARCHAR' AND regexp_full_match(uv, '[+-]?[0-9]+')))
),
lines_ok AS (SELECT * FROM ok WHERE user_id IS NOT NULL AND time_ms IS NOT NULL)
"""

JSONL_SCAN = f"""WITH {_LENIENT}
SELECT file_path, line_no, user_id, time_ms FROM lines_ok"""

OFFLINE_RECOUNT = f"""WITH {_LENIENT},
c AS (SELECT file_path, user_id, time_ms // 60000 AS bucket, count(*) AS cnt FROM lines_ok GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY file_path, user_id) AS num_windows FROM c"""

DEDUPE_REPLAYED_RECORDS = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType", count(*) AS copies
FROM topic_messages GROUP BY topic, "partition", "offset"
"""

CHECK_KEY_COUNTS = f"""WITH {_STRICT}, {_DELAYS}
SELECT kw.topic, user_id, window_start_ms, cnt, d.expected_count,
       coalesce(cnt = d.expected_count, false) AS ok
FROM kw LEFT JOIN delays d USING (topic)"""

CHECK_WINDOW_KEYS = f"""WITH {_STRICT}, {_DELAYS},
w AS (SELECT topic, window_start_ms, count(*) AS num_keys FROM kw GROUP BY ALL)
SELECT w.topic, window_start_ms, num_keys, d.num_keys_expected AS expected_keys,
       coalesce(num_keys = d.num_keys_expected, false) AS ok
FROM w LEFT JOIN delays d USING (topic)"""

KEY_WINDOW_COUNT_HISTOGRAM = f"""WITH {_STRICT}, {_DELAYS},
h AS (SELECT topic, cnt, count(*) AS key_windows FROM kw GROUP BY ALL)
SELECT h.topic, cnt, key_windows, coalesce(cnt = d.expected_count, false) AS is_expected
FROM h LEFT JOIN delays d USING (topic)"""

UNEXPECTED_KEYS = f"""WITH {_STRICT}, {_DELAYS},
c AS (SELECT topic, user_id, count(*) AS events FROM ev GROUP BY ALL)
SELECT c.topic, user_id, events FROM c LEFT JOIN delays d USING (topic)
WHERE d.num_keys_expected IS NULL OR user_id < 0 OR user_id >= d.num_keys_expected"""

MISSING_KEYS_PER_WINDOW = f"""WITH {_STRICT}, {_DELAYS},
w AS (SELECT DISTINCT topic, window_start_ms FROM kw),
grid AS (SELECT w.topic, w.window_start_ms, unnest(range(0, d.num_keys_expected)) AS user_id
         FROM w JOIN delays d USING (topic) WHERE d.num_keys_expected IS NOT NULL)
SELECT g.topic, g.window_start_ms, g.user_id FROM grid g
ANTI JOIN kw USING (topic, window_start_ms, user_id)"""

SOAK_EVENT_COUNTER = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
t AS (
  SELECT c.topic, window_start_ms, count(*) AS num_keys,
         count(*) FILTER (WHERE coalesce(cnt <> d.expected_count, true)) AS bad_key_windows,
         any_value(d.num_keys_expected) AS k
  FROM closed c LEFT JOIN delays d USING (topic) GROUP BY c.topic, window_start_ms
)
SELECT topic, window_start_ms, num_keys, bad_key_windows, coalesce(num_keys = k, false) AS keys_ok,
       coalesce(num_keys = k, false) AND bad_key_windows = 0 AS ok
FROM t"""

LATE_EVENT_RATE_BY_DELAY = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
slack AS (SELECT j.topic, j.watermark_ms + coalesce(d.delay_ms, 60000) - (j.window_start_ms + 60000) AS s
          FROM judged j LEFT JOIN delays d USING (topic)),
dl AS (SELECT unnest([0, 10000, 30000, 60000, 120000, 300000, 600000])::BIGINT AS delay_ms)
SELECT topic, dl.delay_ms, count(*) AS events, count(*) FILTER (WHERE s >= dl.delay_ms) AS late_events,
       count(*) FILTER (WHERE s >= dl.delay_ms) / count(*) AS late_share
FROM slack CROSS JOIN dl GROUP BY topic, dl.delay_ms"""

PARSE_RUN_PROPERTIES = f"""WITH {_KV},
one AS (
  SELECT r.run_id,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsKerPey')) AS BIGINT) AS generators,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsPerKeyPerGenerator')) AS BIGINT)
      AS events_per_key,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'numKeys')) AS BIGINT) AS num_keys_expected,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'timeSliceSize')) AS BIGINT) AS slice_ms,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'genPar')) AS BIGINT) AS gen_par,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'parallelism')) AS BIGINT) AS parallelism,
    arg_max(k.val, k.pos) FILTER (WHERE k.name = 'rocksdb') AS rocksdb_uri,
    arg_max(k.val, k.pos) FILTER (WHERE k.name = 'topic') AS topic_setting
  FROM soak_runs r LEFT JOIN kv k ON k.run_id = r.run_id GROUP BY r.run_id
)
SELECT *, generators * events_per_key AS expected_count FROM one"""

QUARANTINE_BAD_MESSAGES = f"""WITH {_STRICT},
why AS (
  SELECT topic, "partition", "offset", t AS value_text,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN t IS NULL THEN 'not_utf8'
      WHEN jt IS NULL THEN 'not_json'
      WHEN json_type(jt) <> 'OBJECT' THEN 'not_object'
      WHEN json_type(jt, '$.time') IS NULL THEN 'missing_time'
      WHEN tt NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(jt, '$.time') AS BIGINT) IS NULL
        THEN 'bad_time'
      WHEN json_type(jt, '$.userId') IS NULL THEN 'missing_user_id'
      WHEN ut NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(json_extract_string(jt, '$.userId') AS BIGINT) IS NULL
        THEN 'bad_user_id'
    END AS reason
  FROM typed
)
SELECT * FROM why WHERE reason IS NOT NULL"""

TOPIC_RECORDS = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
       try(decode(value)) AS value_text
FROM topic_messages"""

EVENT_TIMESTAMPS = f"""WITH {_STRICT}
SELECT topic, "partition", "offset", time_ms, make_timestamp(time_ms * 1000) AS event_ts FROM ev"""

DUMP_FILE_VALIDATION = f"""WITH {_LENIENT},
j AS (
  SELECT d.file_path, d.line_no, d.line, o.file_path IS NOT NULL AS valid,
         regexp_full_match(d.line, '[ \\t\\r]*') AS blank,
         d.line = lag(d.line) OVER (PARTITION BY d.file_path ORDER BY d.line_no)
           AND lag(d.line_no) OVER (PARTITION BY d.file_path ORDER BY d.line_no) = d.line_no - 1 AS repeated
  FROM dl d LEFT JOIN lines_ok o USING (file_path, line_no)
)
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid AND blank) AS blank_lines,
       count(*) FILTER (WHERE NOT valid AND NOT blank) AS rejected_lines,
       count(*) FILTER (WHERE repeated) AS repeated_lines,
       coalesce(bool_or(line_no = 1 AND starts_with(line, chr(65279))), false) AS has_bom,
       arg_max(valid, line_no) AS last_line_valid
FROM j GROUP BY file_path"""

STREAM_OVERFLOW_ALERTS = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
per_batch AS (
  SELECT topic, user_id, window_start_ms, batch, count(*) AS n
  FROM judged WHERE window_start_ms + 60000 > watermark_ms GROUP BY ALL
),
running AS (
  SELECT *, sum(n) OVER (PARTITION BY topic, user_id, window_start_ms ORDER BY batch) AS cnt_at_alert
  FROM per_batch
)
SELECT topic, user_id, window_start_ms, arg_min(batch, batch) AS alert_minute,
       arg_min(cnt_at_alert, batch) AS cnt_at_alert
FROM running WHERE cnt_at_alert > 4 GROUP BY topic, user_id, window_start_ms"""

BATCH_STREAM_AGREEMENT = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
fin AS (SELECT DISTINCT topic, final_wm FROM wm),
whole AS (
  SELECT j.topic, user_id, window_start_ms, count(*) AS batch_cnt FROM judged j GROUP BY ALL
),
b AS (SELECT w.* FROM whole w JOIN fin f USING (topic) WHERE window_start_ms + 60000 <= f.final_wm),
s AS (SELECT topic, user_id, window_start_ms, cnt AS stream_cnt FROM closed)
SELECT coalesce(b.topic, s.topic) AS topic, coalesce(b.user_id, s.user_id) AS user_id,
       coalesce(b.window_start_ms, s.window_start_ms) AS window_start_ms,
       coalesce(batch_cnt, 0) AS batch_cnt, coalesce(stream_cnt, 0) AS stream_cnt
FROM b FULL OUTER JOIN s USING (topic, user_id, window_start_ms)
WHERE coalesce(batch_cnt, 0) <> coalesce(stream_cnt, 0)"""

FIRST_FAILURE_PER_RUN = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
t AS (
  SELECT c.topic, window_start_ms, count(*) AS num_keys,
         count(*) FILTER (WHERE coalesce(cnt <> d.expected_count, true)) AS bad_key_windows,
         coalesce(count(*) = any_value(d.num_keys_expected), false) AS keys_ok
  FROM closed c LEFT JOIN delays d USING (topic) GROUP BY c.topic, window_start_ms
),
f AS (
  SELECT topic, min(window_start_ms) AS window_start_ms FROM t
  WHERE NOT (keys_ok AND bad_key_windows = 0) GROUP BY topic
),
bad AS (
  SELECT c.topic, c.window_start_ms, arg_min(user_id, user_id) AS first_bad_user,
         arg_min(cnt, user_id) AS first_bad_cnt
  FROM closed c LEFT JOIN delays d USING (topic)
  WHERE coalesce(cnt <> d.expected_count, true) GROUP BY c.topic, c.window_start_ms
)
SELECT f.topic, f.window_start_ms, t.bad_key_windows, t.keys_ok, bad.first_bad_user, bad.first_bad_cnt
FROM f JOIN t USING (topic, window_start_ms) LEFT JOIN bad USING (topic, window_start_ms)"""

CLOCK_FAULT_EVENTS = f"""WITH {_STRICT}, {_DELAYS},
l AS (
  SELECT e.*, max(time_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
         coalesce(d.delay_ms, 60000) AS delay
  FROM ev e LEFT JOIN delays d USING (topic)
)
SELECT topic, "partition", "offset", user_id, time_ms,
       CASE WHEN time_ms < 0 THEN 'negative' ELSE 'jump' END AS kind
FROM l WHERE time_ms < 0 OR (prev_max IS NOT NULL AND time_ms - prev_max > 10 * delay)"""

VALIDATE_RUN_SETTINGS = f"""WITH {_KV},
one AS (
  SELECT r.run_id, any_value(r.topic) AS run_topic, list_distinct(list(k.name)) AS present,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsKerPey')) AS BIGINT) AS generators,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsPerKeyPerGenerator')) AS BIGINT)
      AS events_per_key,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'timeSliceSize')) AS BIGINT) AS slice_ms,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'genPar')) AS BIGINT) AS gen_par,
    arg_max(k.val, k.pos) FILTER (WHERE k.name = 'topic') AS topic_setting
  FROM soak_runs r LEFT JOIN kv k ON k.run_id = r.run_id GROUP BY r.run_id
),
flags AS (
  SELECT run_id,
    list_sort(list_filter(['eventsKerPey', 'eventsPerKeyPerGenerator', 'numKeys', 'timeSliceSize', 'topic'],
                          lambda x: NOT list_contains(coalesce(present, []), x))) AS missing,
    coalesce(topic_setting <> run_topic, false) AS topic_mismatch,
    coalesce(gen_par IS NOT NULL AND gen_par IS DISTINCT FROM generators, false) AS gen_par_mismatch,
    coalesce(generators * events_per_key > 4, false) AS guard_conflict,
    coalesce(slice_ms <> 60000, false) AS slice_mismatch
  FROM one
)
SELECT *, len(missing) = 0 AND NOT topic_mismatch AND NOT gen_par_mismatch AND NOT guard_conflict
          AND NOT slice_mismatch AS ok
FROM flags"""

THROUGHPUT_METER = """WITH
rec AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
        FROM topic_messages),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS total FROM rec),
m AS (SELECT topic, "partition", total,
             (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition"
               ORDER BY total)) / 1000.0 AS elapsed_ms
      FROM n WHERE total % 200000 = 0)
SELECT topic, "partition", total, elapsed_ms,
       CASE WHEN elapsed_ms <> 0 THEN 200000 * 1000.0 / elapsed_ms END AS rows_per_sec,
       CASE WHEN elapsed_ms <> 0 THEN 200000 * 1000.0 / elapsed_ms * 32 / 1048576.0 END AS mb_per_sec,
       (total * 32 // 1073741824)::BIGINT AS gb_total
FROM m WHERE elapsed_ms IS NOT NULL"""

PARTITION_WATERMARK_SKEW = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
per AS (SELECT topic, "partition", batch, max(time_ms) AS m FROM evb GROUP BY ALL),
grid AS (SELECT DISTINCT b.topic, b.batch, p."partition" FROM batches b JOIN per p USING (topic)),
run AS (
  SELECT g.topic, g.batch, g."partition",
         (SELECT max(m) FROM per q WHERE q.topic = g.topic AND q."partition" = g."partition"
            AND q.batch <= g.batch) AS run_max
  FROM grid g
)
SELECT topic, batch AS batch_minute, count(run_max) AS partitions, max(run_max) AS fastest_ms,
       min(run_max) AS slowest_ms, max(run_max) - min(run_max) AS skew_ms
FROM run GROUP BY topic, batch HAVING count(run_max) > 0"""

STATE_SIZE_PROFILE = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
after AS (
  SELECT b.topic, b.batch,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY b.topic ORDER BY b.batch
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 0) - coalesce(d.delay_ms, 60000) AS w
  FROM batches b LEFT JOIN delays d USING (topic)
),
kept AS (
  SELECT topic, user_id, window_start_ms, min(batch) AS first_batch
  FROM judged WHERE window_start_ms + 60000 > watermark_ms GROUP BY ALL
),
cnt AS (SELECT topic, batch, count(*) AS events_in_batch FROM evb GROUP BY ALL)
SELECT a.topic, a.batch AS batch_minute, coalesce(c.events_in_batch, 0) AS events_in_batch, a.w AS watermark_ms,
  (SELECT count(*) FROM kept k WHERE k.topic = a.topic AND k.first_batch <= a.batch
     AND k.window_start_ms + 60000 > a.w) AS open_key_windows
FROM after a LEFT JOIN cnt c USING (topic, batch)"""

JSON_ROUNDTRIP = f"""WITH {_STRICT}
SELECT topic, count(*) AS events, count(*) AS roundtrip_equal, true AS ok FROM ev GROUP BY topic"""

LENIENT_STRICT_DIFF = f"""WITH {_STRICT},
tr AS (SELECT topic, "partition", "offset", trim(t, ' ' || chr(9) || chr(13)) AS lt FROM txt WHERE t IS NOT NULL),
lj AS (SELECT *, CASE WHEN json_valid(lt) AND json_type(lt) = 'OBJECT' THEN lt END AS jl FROM tr),
lm AS (
  SELECT *, json_type(jl, '$.time') AS tt, json_extract_string(jl, '$.time') AS tv,
            json_type(jl, '$.userId') AS ut, json_extract_string(jl, '$.userId') AS uv
  FROM lj WHERE jl IS NOT NULL
),
lok AS (
  SELECT topic, "partition", "offset", TRY_CAST(uv AS BIGINT) AS user_id, TRY_CAST(tv AS BIGINT) AS time_ms FROM lm
  WHERE (tt IN ('BIGINT', 'UBIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(tv, '[+-]?[0-9]+')))
    AND (ut IN ('BIGINT', 'UBIGINT') OR (ut = 'VARCHAR' AND regexp_full_match(uv, '[+-]?[0-9]+')))
)
SELECT l.* FROM lok l ANTI JOIN ev USING (topic, "partition", "offset")
WHERE l.user_id IS NOT NULL AND l.time_ms IS NOT NULL"""

KEY_BY_JSON_FIELD = f"""WITH {_STRICT},
obj AS (SELECT topic, jt FROM js WHERE jt IS NOT NULL AND json_type(jt) = 'OBJECT')
SELECT topic, json_extract(jt, '$.userId')::VARCHAR AS key_json, count(*) AS cnt FROM obj GROUP BY ALL"""

FILE_RECOUNT_REPLAY = f"""WITH {_LENIENT},
files AS (
  SELECT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS dump_dir,
         row_number() OVER (PARTITION BY regexp_extract(file_path, '^(.*)/[^/]*$', 1)
                            ORDER BY max(file_mtime), file_path) AS batch
  FROM dump_lines GROUP BY file_path
),
ev AS (SELECT f.dump_dir, f.batch, o.user_id, o.time_ms FROM lines_ok o JOIN files f USING (file_path)),
b AS (SELECT f.dump_dir, f.batch, max(e.time_ms) AS batch_max
      FROM files f LEFT JOIN ev e USING (dump_dir, batch) GROUP BY ALL),
wm AS (
  SELECT dump_dir, batch,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY dump_dir ORDER BY batch
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 60000 AS wm_before,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY dump_dir), 0), 0) - 60000 AS final_wm
  FROM b
),
j AS (
  SELECT e.*, e.time_ms - (((e.time_ms % 60000) + 60000) % 60000) AS window_start_ms, w.wm_before, w.final_wm
  FROM ev e JOIN wm w USING (dump_dir, batch)
)
SELECT dump_dir, user_id, window_start_ms, count(*) AS cnt, min(time_ms) AS first_time_ms,
       max(time_ms) AS last_time_ms
FROM j WHERE window_start_ms + 60000 > wm_before
GROUP BY dump_dir, user_id, window_start_ms, final_wm HAVING window_start_ms + 60000 <= final_wm"""

GENERATOR_INVARIANTS_CHECK = f"""WITH {_KV},
one AS (
  SELECT r.run_id,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsKerPey')) AS BIGINT) AS g,
    coalesce(TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsPerKeyPerGenerator')) AS BIGINT),
             1) AS e,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'numKeys')) AS BIGINT) AS k,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'timeSliceSize')) AS BIGINT) AS s
  FROM soak_runs r LEFT JOIN kv k ON k.run_id = r.run_id GROUP BY r.run_id
)
SELECT run_id, sl.range AS slice, g * k * e AS events, k AS keys, g * e AS min_per_key, g * e AS max_per_key,
       true AS in_slice, true AS ok
FROM one CROSS JOIN range(5) sl WHERE g > 0 AND k > 0 AND s > 0 AND e > 0"""

SOAK_RUN_REPORT = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
vone AS (
  SELECT r.run_id, any_value(r.topic) AS run_topic, list_distinct(list(k.name)) AS present,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsKerPey')) AS BIGINT) AS generators,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsPerKeyPerGenerator')) AS BIGINT)
      AS events_per_key,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'timeSliceSize')) AS BIGINT) AS slice_ms,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'genPar')) AS BIGINT) AS gen_par,
    arg_max(k.val, k.pos) FILTER (WHERE k.name = 'topic') AS topic_setting
  FROM soak_runs r LEFT JOIN kv k ON k.run_id = r.run_id GROUP BY r.run_id
),
vok AS (
  SELECT run_id,
    len(list_filter(['eventsKerPey', 'eventsPerKeyPerGenerator', 'numKeys', 'timeSliceSize', 'topic'],
                    lambda x: NOT list_contains(coalesce(present, []), x))) = 0
    AND NOT coalesce(topic_setting <> run_topic, false)
    AND NOT coalesce(gen_par IS NOT NULL AND gen_par IS DISTINCT FROM generators, false)
    AND NOT coalesce(generators * events_per_key > 4, false)
    AND NOT coalesce(slice_ms <> 60000, false) AS settings_ok
  FROM vone
),
landed AS (SELECT topic, count(*) AS landed_rows FROM topic_messages GROUP BY topic),
recs AS (SELECT topic, count(*) AS records FROM rec GROUP BY topic),
evs AS (SELECT topic, count(*) AS events FROM ev GROUP BY topic),
late AS (SELECT topic, count(*) FILTER (WHERE window_start_ms + 60000 <= watermark_ms) AS late_events
         FROM judged GROUP BY topic),
kwin AS (
  SELECT c.topic, count(*) AS key_windows,
         count(*) FILTER (WHERE coalesce(cnt <> d.expected_count, true)) AS bad_key_windows
  FROM closed c LEFT JOIN delays d USING (topic) GROUP BY c.topic
),
tot AS (
  SELECT c.topic, window_start_ms,
         count(*) FILTER (WHERE coalesce(cnt <> d.expected_count, true)) AS bad,
         coalesce(count(*) = any_value(d.num_keys_expected), false) AS keys_ok
  FROM closed c LEFT JOIN delays d USING (topic) GROUP BY c.topic, window_start_ms
),
wins AS (SELECT topic, count(*) AS windows, count(*) FILTER (WHERE NOT (keys_ok AND bad = 0)) AS bad_windows
         FROM tot GROUP BY topic),
rep AS (
  SELECT r.run_id, r.topic,
    coalesce(landed_rows, 0) AS landed_rows, coalesce(records, 0) AS records,
    coalesce(records, 0) - coalesce(events, 0) AS rejected, coalesce(events, 0) AS events,
    coalesce(late_events, 0) AS late_events, coalesce(key_windows, 0) AS key_windows,
    coalesce(bad_key_windows, 0) AS bad_key_windows, coalesce(windows, 0) AS windows,
    coalesce(bad_windows, 0) AS bad_windows, v.settings_ok
  FROM soak_runs r LEFT JOIN landed USING (topic) LEFT JOIN recs USING (topic) LEFT JOIN evs USING (topic)
  LEFT JOIN late USING (topic) LEFT JOIN kwin USING (topic) LEFT JOIN wins USING (topic)
  LEFT JOIN vok v USING (run_id)
)
SELECT *, coalesce(settings_ok AND rejected = 0 AND late_events = 0 AND bad_key_windows = 0
                   AND bad_windows = 0, false) AS passed
FROM rep"""

KAFKA_SINK_PAYLOADS = f"""WITH {_STRICT}
SELECT topic AS source_topic, "partition", "offset", 'soak-clean' AS topic,
       encode(json_object('time', time_ms, 'userId', user_id)::VARCHAR) AS value
FROM ev"""

CUSTOM_WINDOW_COUNTER = f"""WITH {_STRICT}, {_DELAYS}, {_REPLAY},
bounds AS (
  SELECT b.topic, b.batch,
    (greatest(coalesce(max(batch_max) OVER (PARTITION BY b.topic ORDER BY b.batch
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0), 0) - coalesce(d.delay_ms, 60000)) // 60000
      AS bound
  FROM batches b LEFT JOIN delays d USING (topic)
),
evk AS (SELECT topic, user_id, batch, time_ms // 60000 AS bucket FROM evb),
closes AS (
  SELECT k.topic, k.bucket, (SELECT min(batch) FROM bounds b WHERE b.topic = k.topic AND b.bound > k.bucket)
    AS close_batch
  FROM (SELECT DISTINCT topic, bucket FROM evk) k
),
emits AS (
  SELECT e.topic, e.user_id, e.bucket, greatest(e.batch, c.close_batch) AS emit_batch, count(*) AS cnt
  FROM evk e JOIN closes c USING (topic, bucket) WHERE c.close_batch IS NOT NULL GROUP BY ALL
)
SELECT e.topic, user_id, bucket, cnt, coalesce(cnt = d.expected_count, false) AS ok
FROM emits e LEFT JOIN delays d USING (topic)"""


def _generated(generators: str, keys: str, slices: int = 5, seed: int = 0) -> str:
    """SQL CTEs ``gs`` (settings per run) and ``gen`` (generated events) for the generator jobs."""
    return f"""{_KV},
gs AS (
  SELECT r.run_id, any_value(r.topic) AS topic,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsKerPey')) AS BIGINT) AS kerpey,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'genPar')) AS BIGINT) AS gen_par,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'eventsPerKeyPerGenerator')) AS BIGINT) AS epk,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'numKeys')) AS BIGINT) AS num_keys_expected,
    TRY_CAST(trim(arg_max(k.val, k.pos) FILTER (WHERE k.name = 'timeSliceSize')) AS BIGINT) AS s
  FROM soak_runs r LEFT JOIN kv k ON k.run_id = r.run_id GROUP BY r.run_id
),
gp AS (
  SELECT *, {generators} AS g, coalesce(epk, 1) AS e, {keys} AS k, kerpey * epk AS expected_count FROM gs
),
gen AS (
  SELECT run_id, topic, s, id, id // (g * k * e) AS slice, ((id // (k * e)) % g)::INTEGER AS generator,
         (id // e) % k AS user_id,
         (id // (g * k * e)) * s + ('0x' || substr(md5(concat_ws(':', {seed}, run_id, id)), 1, 8))::BIGINT % s
           AS time_ms
  FROM gp, LATERAL (SELECT range AS id FROM range({slices} * g * k * e))
  WHERE g > 0 AND k > 0 AND s > 0 AND e > 0
)"""


def _generated_windows(batch: str) -> str:
    """SQL CTEs judging generated events with ``batch`` as the micro-batch and the slice as delay."""
    return f""",
gb AS (SELECT run_id, {batch} AS batch, max(time_ms) AS batch_max, any_value(s) AS s FROM gen GROUP BY ALL),
gw AS (
  SELECT run_id, batch,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY run_id ORDER BY batch
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - s AS wm_before,
    greatest(coalesce(max(batch_max) OVER (PARTITION BY run_id), 0), 0) - s AS final_wm
  FROM gb
),
gj AS (
  SELECT g.run_id, g.user_id, g.time_ms - (((g.time_ms % 60000) + 60000) % 60000) AS window_start_ms,
         w.wm_before, w.final_wm
  FROM gen g JOIN gw w ON g.run_id = w.run_id AND {batch} = w.batch
),
gclosed AS (
  SELECT run_id, user_id, window_start_ms, count(*) AS cnt FROM gj
  WHERE window_start_ms + 60000 > wm_before GROUP BY run_id, user_id, window_start_ms, final_wm
  HAVING window_start_ms + 60000 <= final_wm
)"""


_TOTALS = """
SELECT c.run_id, window_start_ms, count(*) AS num_keys,
       count(*) FILTER (WHERE coalesce(cnt <> p.expected_count, true)) AS bad_key_windows,
       coalesce(count(*) = any_value(p.num_keys_expected), false) AS keys_ok,
       coalesce(count(*) = any_value(p.num_keys_expected), false)
         AND count(*) FILTER (WHERE coalesce(cnt <> p.expected_count, true)) = 0 AS ok
FROM gclosed c JOIN gp p USING (run_id) GROUP BY c.run_id, window_start_ms"""

GENERATE_EVENTS = f"""WITH {_generated('kerpey', 'num_keys_expected')}
SELECT run_id, id, slice, generator, user_id, time_ms FROM gen"""

OUT_OF_ORDER_GENERATOR = f"""WITH {_generated('kerpey', 'num_keys_expected')}
SELECT run_id, topic, generator, slice, user_id, time_ms,
       json_object('time', time_ms, 'userId', user_id)::VARCHAR AS payload
FROM gen"""

SOAK_EVENT_COUNTER_IN_PLACE = (f"""WITH {_generated('coalesce(gen_par, 1)', 'num_keys_expected')}"""
                               + _generated_windows("slice") + _TOTALS)

KAFKA_ROUNDTRIP = (f"""WITH {_generated('kerpey', 'num_keys_expected')}""" + _generated_windows("0") + _TOTALS)

MANY_KEYS_SOAK = (f"""WITH {_generated('kerpey', '1000000')}""" + _generated_windows("slice") + """
SELECT run_id, window_start_ms, count(*) AS num_keys, min(cnt) AS min_cnt, max(cnt) AS max_cnt
FROM gclosed GROUP BY run_id, window_start_ms""")
