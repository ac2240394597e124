"""DuckDB SQL stating what the message-log jobs return, over the same landed tables.

Each constant is an independent statement of one job's result, used by the
tests to check the Spark jobs.  Shared common table expressions are kept as
text fragments so every statement reads top to bottom.
"""

# Distinct order messages, decoded: key text, tombstone flag, JSON fields; only
# values that are null or JSON objects, and only non-null keys.
ORDER_MESSAGES = """
om AS (
  SELECT DISTINCT "partition", "offset", "timestamp", try(decode(key)) AS order_key, value,
         try(decode(value)) AS vtext
  FROM message_log WHERE topic = 'shop.orders'
),
oj AS (
  SELECT *, CASE WHEN vtext IS NOT NULL AND json_valid(vtext) THEN vtext::JSON END AS j FROM om
),
oall AS (
  SELECT "partition", "offset", "timestamp", order_key, value IS NULL AS tomb,
         value IS NOT NULL AND (j IS NULL OR json_type(j) <> 'OBJECT') AS bad,
         TRY_CAST(j->>'customer_id' AS BIGINT) AS customer_id, j->>'status' AS status,
         TRY_CAST(j->>'amount_cents' AS BIGINT) AS amount_cents, j->>'currency' AS currency,
         TRY_CAST(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at
  FROM oj
),
ogood AS (SELECT * FROM oall WHERE order_key IS NOT NULL AND NOT bad)
"""

# Live customers: latest envelope per key id; a null value or null 'after' deletes.
CUSTOMER_STATE = """
cm AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM message_log WHERE topic = 'shop.customers.cdc'),
cj AS (
  SELECT "partition", "offset", "timestamp", TRY_CAST(try(CAST(try(decode(key)) AS JSON))->>'id' AS BIGINT) AS key_id,
         value, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
  FROM cm
),
cgood AS (
  SELECT *, value IS NULL OR (j->'after') IS NULL OR json_type(j->'after') = 'NULL' AS tomb
  FROM cj WHERE key_id IS NOT NULL AND (value IS NULL OR json_type(j) = 'OBJECT')
),
cstate AS (
  SELECT TRY_CAST(j->'after'->>'id' AS BIGINT) AS id, j->'after'->>'name' AS name, j->'after'->>'email' AS email,
         j->'after'->>'tier' AS tier, TRY_CAST(j->'after'->>'credit' AS DECIMAL(12,2)) AS credit
  FROM (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC, "partition" DESC) AS rn FROM cgood)
  WHERE rn = 1 AND NOT tomb
)
"""


def _state(name: str, cond: str = "TRUE", cols: str = "order_key, status, amount_cents") -> str:
    return f"""
{name} AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM ogood WHERE {cond})
  WHERE rn = 1 AND NOT tomb
)"""


CUT = "\"timestamp\" < TIMESTAMPTZ '2026-02-01 00:00:00+00'"
S1 = _state("s1", CUT)
S2 = _state("s2")

_FULL = 'order_key, customer_id, status, amount_cents, currency, updated_at, "partition" AS src_partition, "offset" AS src_offset'
_AS_OF = "\"timestamp\" <= TIMESTAMPTZ '2026-02-15 00:00:00+00'"

ORDERS_UPSERT_STATE = f"""
WITH {ORDER_MESSAGES},
{_state("s", "TRUE", _FULL)}
SELECT * FROM s
"""

ORDERS_UPSERT_INLINE_ERRORS = f"""
WITH {ORDER_MESSAGES},
w AS (SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY "offset" DESC, "partition" DESC) AS rn
      FROM oall WHERE order_key IS NOT NULL)
SELECT order_key, CASE WHEN NOT bad THEN status END, CASE WHEN NOT bad THEN amount_cents END,
       CASE WHEN bad THEN 'value is not a JSON object' END
FROM w WHERE rn = 1 AND NOT tomb
"""

ENVELOPE_NONE_ORDERS = f"""
WITH {ORDER_MESSAGES}
SELECT "partition", "offset", order_key, status, amount_cents, "timestamp" FROM oall WHERE NOT tomb AND NOT bad
"""

ORDERS_STATE_AS_OF = f"""
WITH {ORDER_MESSAGES}, {_state("s", _AS_OF)}
SELECT * FROM s
"""

LIVE_ORDERS_BY_TIER = f"""
WITH {ORDER_MESSAGES}, {CUSTOMER_STATE}, {_state("s", "TRUE", "order_key, customer_id, status, amount_cents")}
SELECT CASE WHEN c.id IS NULL THEN 'unknown' ELSE c.tier END AS tier, lower(trim(s.status)) AS status, count(*) AS live_orders,
       coalesce(sum(s.amount_cents), 0) AS value_cents
FROM s LEFT JOIN cstate c ON s.customer_id = c.id
GROUP BY ALL
"""

ORDER_DETAILS = f"""
WITH {ORDER_MESSAGES}, {CUSTOMER_STATE}, {_state("s", "TRUE", "order_key, customer_id, status, amount_cents, currency")}
SELECT s.order_key, s.customer_id, s.status, s.amount_cents, s.currency, c.name AS customer_name, c.tier AS customer_tier
FROM s LEFT JOIN cstate c ON s.customer_id = c.id
"""

CUSTOMERS_DEBEZIUM_STATE = f"""
WITH {CUSTOMER_STATE}
SELECT * FROM cstate
"""

DECODE_KEY_VALUE = f"""
WITH {CUSTOMER_STATE}
SELECT "partition", "offset", key_id, try(decode(value)) FROM cj
"""

SENSOR_CSV_APPEND = """
WITH m AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS t FROM message_log WHERE topic = 'plant.sensors.csv'),
f AS (SELECT *, string_split(t, ',') AS p FROM m WHERE t IS NOT NULL)
SELECT p[1], TRY_CAST(p[2] AS DOUBLE), p[3], TRY_CAST(p[4] AS TIMESTAMPTZ), "partition", "offset"
FROM f WHERE len(p) = 4 AND TRY_CAST(p[2] AS DOUBLE) IS NOT NULL AND TRY_CAST(p[4] AS TIMESTAMPTZ) IS NOT NULL
"""

APP_LOG_TEXT = """
SELECT DISTINCT "partition", "offset", try(decode(key)), try(decode(value)),
       value IS NULL OR try(decode(value)) IS NOT NULL
FROM message_log WHERE topic = 'app.logs'
"""

SOURCE_PROGRESS = """
SELECT topic, "partition", max("offset") + 1, count(DISTINCT "offset") FROM message_log GROUP BY ALL
"""

LOG_WITH_METADATA = """
SELECT DISTINCT try(decode(value)), try(decode(key)), "partition", "offset", "timestamp", headers
FROM message_log WHERE topic = 'shop.orders'
"""

START_AT_OFFSETS = """
WITH d AS (SELECT DISTINCT "partition", "offset", key FROM message_log WHERE topic = 'shop.orders'),
o AS (SELECT DISTINCT "partition", "offset" FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS rk,
             count(*) OVER (PARTITION BY "partition") AS n FROM o),
s AS (SELECT "partition", "offset" AS start FROM r WHERE rk = ceil(n / 2.0) AND "partition" IN (0, 1, 2))
SELECT d."partition", d."offset", try(decode(d.key))
FROM d LEFT JOIN s USING ("partition") WHERE s.start IS NULL OR d."offset" >= s.start
"""

START_AT_TIMESTAMP = """
WITH d AS (SELECT DISTINCT "partition", "offset", "timestamp" FROM message_log WHERE topic = 'shop.orders'),
s AS (SELECT "partition", min("offset") AS start FROM d
      WHERE "timestamp" >= TIMESTAMPTZ '2026-02-01 00:00:00+00' GROUP BY ALL)
SELECT d.* FROM d JOIN s USING ("partition") WHERE d."offset" >= s.start
"""

DECODE_ERROR_REPORT = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value, try(decode(value)) AS t FROM message_log)
SELECT topic,
  CASE WHEN value IS NULL THEN 'tombstone'
       WHEN topic IN ('shop.orders', 'shop.customers.cdc') THEN
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN 'ok' ELSE 'bad_json' END
       WHEN topic = 'plant.sensors.csv' THEN CASE WHEN len(string_split(t, ',')) = 4 THEN 'ok' ELSE 'bad_csv' END
       WHEN topic = 'app.logs' THEN CASE WHEN t IS NOT NULL THEN 'ok' ELSE 'bad_utf8' END
       ELSE 'unknown_topic' END AS outcome,
  count(*)
FROM m GROUP BY ALL
"""

CONFORM_NESTED = f"""
WITH {ORDER_MESSAGES}
SELECT "partition", "offset",
  CASE WHEN (j->'lines') IS NULL OR json_type(j->'lines') <> 'ARRAY' THEN NULL
       ELSE list_transform(CAST(j->'lines' AS JSON[]),
              lambda x: {{'sku': json_extract_string(x, 'sku'), 'qty': TRY_CAST(json_extract_string(x, 'qty') AS INTEGER)}}) END
FROM oj WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
"""

CHANGES_BETWEEN = f"""
WITH {ORDER_MESSAGES}, {S1}, {S2}
SELECT order_key, status, amount_cents, 2 AS _batch, sum(d) AS _diff FROM (
  SELECT *, -1 AS d FROM s1 UNION ALL SELECT *, 1 AS d FROM s2)
GROUP BY order_key, status, amount_cents HAVING sum(d) <> 0
"""

APPLY_CHANGES = f"""
WITH {ORDER_MESSAGES}, {S2}
SELECT * FROM s2
"""

UPSERT_CHANGES = f"""
WITH {ORDER_MESSAGES},
x AS (SELECT *, lag(tomb) OVER w AS ptomb, lag(status) OVER w AS pstatus, lag(amount_cents) OVER w AS pamt,
             row_number() OVER w AS rn
      FROM ogood WINDOW w AS (PARTITION BY order_key ORDER BY "offset", "partition"))
SELECT order_key, pstatus, pamt, "offset", -1 FROM x WHERE rn > 1 AND NOT ptomb
UNION ALL
SELECT order_key, status, amount_cents, "offset", 1 FROM x WHERE NOT tomb
"""

ORDERS_DAILY_CHANGE_COUNTS = f"""
WITH {ORDER_MESSAGES},
x AS (SELECT *, coalesce(NOT lag(tomb) OVER w, FALSE) AS present
      FROM ogood WINDOW w AS (PARTITION BY order_key ORDER BY "offset", "partition"))
SELECT CAST("timestamp" AS DATE) AS day,
  CASE WHEN NOT present AND NOT tomb THEN 'insert' WHEN present AND NOT tomb THEN 'update'
       WHEN present AND tomb THEN 'delete' ELSE 'noop' END AS kind, count(*)
FROM x GROUP BY ALL
"""

_TWO_BATCHES = f"""
WITH {ORDER_MESSAGES}, {S1}, {S2},
b1 AS (SELECT 1 AS b, order_key AS k, NULL AS bs, NULL AS ba, NULL AS bk, status AS s, amount_cents AS a, TRUE AS live FROM s1),
b2 AS (SELECT 2 AS b, coalesce(s2.order_key, s1.order_key) AS k, s1.status AS bs, s1.amount_cents AS ba,
              s1.order_key AS bk, s2.status AS s, s2.amount_cents AS a, s2.order_key IS NOT NULL AS live
       FROM s1 FULL OUTER JOIN s2 ON s1.order_key = s2.order_key
       WHERE s1.order_key IS NULL OR s2.order_key IS NULL
          OR s1.status IS DISTINCT FROM s2.status OR s1.amount_cents IS DISTINCT FROM s2.amount_cents),
msgs AS (SELECT * FROM b1 UNION ALL SELECT * FROM b2)
"""

SINK_UPSERT = _TWO_BATCHES + """
SELECT b, k, CASE WHEN live THEN json_object('order_key', k, 'status', s, 'amount_cents', a)::VARCHAR END FROM msgs
"""

SINK_DEBEZIUM = _TWO_BATCHES + """
SELECT b, k, CASE WHEN bk IS NOT NULL THEN json_object('order_key', k, 'status', bs, 'amount_cents', ba)::VARCHAR END,
       CASE WHEN live THEN json_object('order_key', k, 'status', s, 'amount_cents', a)::VARCHAR END FROM msgs
"""

SINK_SNAPSHOT_THEN_CHANGES = f"""
WITH {ORDER_MESSAGES}, {S1}, {S2}
SELECT *, 0 AS _batch, 1 AS _diff FROM s1
UNION ALL
SELECT order_key, status, amount_cents, 1, sum(d) FROM (
  SELECT *, -1 AS d FROM s1 UNION ALL SELECT *, 1 AS d FROM s2)
GROUP BY order_key, status, amount_cents HAVING sum(d) <> 0
"""

SINK_PARTITION_BY = f"""
WITH {ORDER_MESSAGES}, {S2}
SELECT order_key, coalesce(((amount_cents % 8) + 8) % 8, 0) FROM s2
"""

MAINTAIN_AGGREGATE = f"""
WITH {ORDER_MESSAGES}, {S2}
SELECT status, count(*), sum(amount_cents), min(amount_cents), max(amount_cents), avg(amount_cents) FROM s2 GROUP BY ALL
"""

MAINTAIN_JOIN = f"""
WITH {ORDER_MESSAGES}, {CUSTOMER_STATE}, {_state("s", "TRUE", "order_key, customer_id, status, amount_cents")}
SELECT s.order_key, s.customer_id, s.status, s.amount_cents, c.tier, c.name
FROM s JOIN cstate c ON s.customer_id = c.id
"""

# Order state at the end of every day that has messages (batch = days since 2026-01-01).
_DAILY_ORDER_STATES = f"""
WITH {ORDER_MESSAGES},
days AS (SELECT DISTINCT datediff('day', DATE '2026-01-01', CAST("timestamp" AS DATE)) AS b FROM ogood),
pb AS (SELECT b, lag(b) OVER (ORDER BY b) AS prev FROM days),
dst AS (
  SELECT b, order_key, customer_id, status, amount_cents FROM (
    SELECT days.b, g.*, row_number() OVER (PARTITION BY days.b, g.order_key ORDER BY g."offset" DESC, g."partition" DESC) AS rn
    FROM days JOIN ogood g ON CAST(g."timestamp" AS DATE) <= DATE '2026-01-01' + days.b::INTEGER)
  WHERE rn = 1 AND NOT tomb
)
"""

STORED_VIEW_REFRESH = _DAILY_ORDER_STATES + """,
v AS (SELECT b, customer_id, count(*) AS orders, sum(amount_cents) AS total FROM dst GROUP BY ALL),
diff AS (
  SELECT pb.b, customer_id, orders, total, 1 AS d FROM pb JOIN v ON v.b = pb.b
  UNION ALL
  SELECT pb.b, customer_id, orders, total, -1 AS d FROM pb JOIN v ON v.b = pb.prev)
SELECT customer_id, orders, total, b, sum(d) FROM diff GROUP BY ALL HAVING sum(d) <> 0
"""

SINK_CUTOVER = _DAILY_ORDER_STATES + """,
cm AS (SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM message_log WHERE topic = 'shop.customers.cdc'),
cj AS (
  SELECT "partition", "offset", "timestamp", TRY_CAST(try(CAST(try(decode(key)) AS JSON))->>'id' AS BIGINT) AS key_id,
         value, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS j
  FROM cm
),
cgood AS (
  SELECT *, value IS NULL OR (j->'after') IS NULL OR json_type(j->'after') = 'NULL' AS tomb
  FROM cj WHERE key_id IS NOT NULL AND (value IS NULL OR json_type(j) = 'OBJECT')
),
cdays AS (SELECT DISTINCT datediff('day', DATE '2026-01-01', CAST("timestamp" AS DATE)) AS b FROM cgood),
cpb AS (SELECT b, lag(b) OVER (ORDER BY b) AS prev FROM cdays),
cdst AS (
  SELECT b, key_id, j->'after'->>'tier' AS tier FROM (
    SELECT cdays.b, g.*, row_number() OVER (PARTITION BY cdays.b, g.key_id ORDER BY g."offset" DESC, g."partition" DESC) AS rn
    FROM cdays JOIN cgood g ON CAST(g."timestamp" AS DATE) <= DATE '2026-01-01' + cdays.b::INTEGER)
  WHERE rn = 1 AND NOT tomb
),
od AS (
  SELECT key, value, b, sum(d) AS n FROM (
    SELECT pb.b, order_key AS key, status AS value, 1 AS d FROM pb JOIN dst ON dst.b = pb.b
    UNION ALL SELECT pb.b, order_key, status, -1 FROM pb JOIN dst ON dst.b = pb.prev)
  GROUP BY ALL HAVING sum(d) <> 0
),
cd AS (
  SELECT key, value, b, sum(d) AS n FROM (
    SELECT cpb.b, CAST(key_id AS VARCHAR) AS key, tier AS value, 1 AS d FROM cpb JOIN cdst ON cdst.b = cpb.b
    UNION ALL SELECT cpb.b, CAST(key_id AS VARCHAR), tier, -1 FROM cpb JOIN cdst ON cdst.b = cpb.prev)
  GROUP BY ALL HAVING sum(d) <> 0
)
SELECT * FROM od WHERE b < 30 UNION ALL SELECT * FROM cd WHERE b >= 30
"""

ORDERS_UPSERT_STREAM = f"""
WITH {ORDER_MESSAGES}, {_state("s", "TRUE", 'order_key, status, amount_cents, "offset"')}
SELECT * FROM s
"""

SINK_TABLE_UPSERT = APPLY_CHANGES

SENSOR_HOURLY_STATS = """
WITH m AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS t FROM message_log WHERE topic = 'plant.sensors.csv'),
f AS (SELECT *, string_split(t, ',') AS p FROM m WHERE t IS NOT NULL),
r AS (SELECT p[1] AS sensor, TRY_CAST(p[2] AS DOUBLE) AS reading, TRY_CAST(p[4] AS TIMESTAMPTZ) AS ts FROM f
      WHERE len(p) = 4 AND TRY_CAST(p[2] AS DOUBLE) IS NOT NULL AND TRY_CAST(p[4] AS TIMESTAMPTZ) IS NOT NULL)
SELECT sensor, date_trunc('hour', ts), count(*), avg(reading), min(reading), max(reading) FROM r GROUP BY ALL
"""

ORDERS_QUARANTINE = f"""
WITH {ORDER_MESSAGES}
SELECT "partition", "offset", "timestamp", order_key, CASE WHEN order_key IS NULL THEN 'null_key' ELSE 'bad_value' END
FROM oall WHERE order_key IS NULL OR bad
"""

SENSOR_QUARANTINE = """
WITH m AS (SELECT DISTINCT "partition", "offset", value, try(decode(value)) AS t FROM message_log WHERE topic = 'plant.sensors.csv'),
f AS (SELECT *, string_split(t, ',') AS p FROM m),
r AS (
  SELECT "partition", "offset", CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN t IS NULL THEN 'bad_utf8'
    WHEN len(p) <> 4 THEN 'field_count'
    WHEN TRY_CAST(p[2] AS DOUBLE) IS NULL THEN 'bad_reading'
    WHEN TRY_CAST(p[4] AS TIMESTAMPTZ) IS NULL THEN 'bad_time'
  END AS reason FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

LOG_OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o FROM message_log),
r AS (SELECT topic, p, min(o) AS lo, max(o) AS hi FROM (SELECT *, o - row_number() OVER (PARTITION BY topic, p ORDER BY o) AS g FROM o) GROUP BY topic, p, g)
SELECT topic, p, lo, hi, lo - lag(hi) OVER (PARTITION BY topic, p ORDER BY lo) - 1 FROM r
"""

COMPACT_LOG = """
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) AS n FROM message_log
  WHERE topic IN ('shop.orders', 'shop.customers.cdc') AND key IS NOT NULL AND (value IS NULL OR coalesce(try(json_type(decode(value))) = 'OBJECT', false))
)
SELECT topic, "partition", "offset", "timestamp", key, value, headers FROM m WHERE n = 1
"""
