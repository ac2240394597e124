"""DuckDB SQL stating what the change-feed jobs return, over the same landed tables."""

# Distinct accounts changes with the row key (from after, else before).
ACCOUNT_CHANGES = """
ac AS (
  SELECT DISTINCT lsn, op, before, after FROM cdc_feed
  WHERE source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'accounts'
),
ak AS (
  SELECT *, coalesce(TRY_CAST(after::JSON->>'id' AS BIGINT), TRY_CAST(before::JSON->>'id' AS BIGINT)) AS id FROM ac
),
alive AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM ak WHERE id IS NOT NULL)
  WHERE rn = 1 AND op <> 'd'
)
"""

# The ledger as a multiset: signed whole-row counts summed per row.
LEDGER_COUNTS = """
lc AS (
  SELECT DISTINCT lsn, op, before, after FROM cdc_feed
  WHERE source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'ledger_entries'
),
ls AS (
  SELECT TRY_CAST(before::JSON->>'account_id' AS BIGINT) AS account_id, TRY_CAST(before::JSON->>'amount' AS DECIMAL(12,2)) AS amount,
         before::JSON->>'memo' AS memo, -1 AS d FROM lc WHERE op IN ('d', 'u') AND before IS NOT NULL
  UNION ALL
  SELECT TRY_CAST(after::JSON->>'account_id' AS BIGINT), TRY_CAST(after::JSON->>'amount' AS DECIMAL(12,2)),
         after::JSON->>'memo', 1 FROM lc WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL
),
lcount AS (SELECT account_id, amount, memo, sum(d) AS n FROM ls GROUP BY ALL HAVING sum(d) > 0)
"""

CDC_REPLICATE_ACCOUNTS = f"""
WITH {ACCOUNT_CHANGES}
SELECT id, after::JSON->>'full_name', after::JSON->>'email', TRY_CAST(after::JSON->>'age' AS INTEGER),
       TRY_CAST(after::JSON->>'salary' AS DECIMAL(10,2)), TRY_CAST(after::JSON->>'is_active' AS BOOLEAN),
       TRY_CAST(after::JSON->>'created_at' AS TIMESTAMPTZ), TRY_CAST(after::JSON->>'updated_at' AS TIMESTAMPTZ),
       after::JSON->>'$."display-name"', lsn
FROM alive
"""

CDC_REPLICATE_KEYLESS = f"""
WITH {LEDGER_COUNTS}
SELECT account_id, amount, memo FROM lcount, range(CAST(n AS BIGINT))
"""

LEDGER_DEBEZIUM = """
WITH lc AS (
  SELECT DISTINCT lsn, op, before, after, datediff('day', DATE '1970-01-01', CAST(commit_ts AS DATE)) AS b FROM cdc_feed
  WHERE source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'ledger_entries'
),
ls AS (
  SELECT b, TRY_CAST(before::JSON->>'account_id' AS BIGINT) AS account_id,
         TRY_CAST(before::JSON->>'amount' AS DECIMAL(12,2)) AS amount, before::JSON->>'memo' AS memo, -1 AS d
  FROM lc WHERE op IN ('d', 'u') AND before IS NOT NULL
  UNION ALL
  SELECT b, TRY_CAST(after::JSON->>'account_id' AS BIGINT), TRY_CAST(after::JSON->>'amount' AS DECIMAL(12,2)),
         after::JSON->>'memo', 1 FROM lc WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL
),
net AS (SELECT b, account_id, amount, memo, sum(d) AS n FROM ls GROUP BY ALL HAVING sum(d) <> 0),
msg AS (SELECT b, n, json_object('account_id', account_id, 'amount', amount, 'memo', memo)::VARCHAR AS j FROM net)
SELECT b AS _batch, NULL::VARCHAR AS key, CASE WHEN n < 0 THEN j END AS before, CASE WHEN n > 0 THEN j END AS after
FROM msg, range(CAST(abs(n) AS BIGINT))
"""


def _keyed(db: str, schema: str, table: str, key: str, cols: str) -> str:
    return f"""
WITH c AS (
  SELECT DISTINCT lsn, op, before, after FROM cdc_feed
  WHERE source_db = '{db}' AND schema_name = '{schema}' AND table_name = '{table}'
),
k AS (SELECT *, coalesce(TRY_CAST(after::JSON->>'{key}' AS BIGINT), TRY_CAST(before::JSON->>'{key}' AS BIGINT)) AS kid FROM c),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kid ORDER BY lsn DESC) AS rn FROM k WHERE kid IS NOT NULL)
      WHERE rn = 1 AND op <> 'd')
SELECT {cols} FROM w
"""


CDC_EXCLUDE_COLUMNS = _keyed(
    "mssql_ops", "dbo", "devices", "device_id",
    "kid, after::JSON->>'name', TRY_CAST(after::JSON->>'tiny_int' AS SMALLINT), "
    "TRY_CAST(after::JSON->>'firmware_built' AS TIMESTAMPTZ)",
)

CDC_TEXT_COLUMNS = _keyed("shop", "shop", "order_status", "order_id", "kid, after::JSON->>'status', after::JSON->>'tags'")

CDC_BACKFILL_TABLES = _keyed("mssql_ops", "dbo", "devices", "device_id", "'devices', kid, after")

CDC_ROUTE_TABLES = """
SELECT DISTINCT table_name, lsn, op, after, before FROM cdc_feed
WHERE (schema_name, table_name) IN (('public', 'accounts'), ('shop', 'order_status'), ('dbo', 'devices'))
"""

CDC_SOURCE_PROGRESS = """
SELECT source_db, max(lsn), count(DISTINCT lsn), max(commit_ts) FROM cdc_feed GROUP BY ALL
"""

CDC_FEED_OUTSIDE_LIST = """
SELECT lsn, schema_name, table_name, op FROM cdc_feed
WHERE NOT coalesce((schema_name = 'public' AND table_name = 'accounts') OR (schema_name = 'shop' AND table_name = 'order_status'), FALSE)
"""

CDC_TRANSACTION_SIZES = """
SELECT tx_id, count(DISTINCT lsn), count(DISTINCT concat_ws('.', source_db, schema_name, table_name)),
       min(lsn), max(lsn), max(commit_ts)
FROM cdc_feed GROUP BY ALL
"""

ACCOUNTS_CHANGE_STREAM = f"""
WITH {ACCOUNT_CHANGES}
SELECT TRY_CAST(before::JSON->>'id' AS BIGINT), before::JSON->>'email', TRY_CAST(before::JSON->>'salary' AS DECIMAL(10,2)), lsn, -1
FROM ac WHERE op IN ('d', 'u') AND before IS NOT NULL
UNION ALL
SELECT TRY_CAST(after::JSON->>'id' AS BIGINT), after::JSON->>'email', TRY_CAST(after::JSON->>'salary' AS DECIMAL(10,2)), lsn, 1
FROM ac WHERE op IN ('r', 'c', 'u') AND after IS NOT NULL
"""

ACCOUNT_LEDGER_BALANCE = f"""
WITH {ACCOUNT_CHANGES}, {LEDGER_COUNTS},
per AS (SELECT account_id, sum(n) AS entries, sum(amount * n) AS bal FROM lcount GROUP BY ALL)
SELECT a.id, a.after::JSON->>'full_name', coalesce(p.entries, 0), CAST(coalesce(p.bal, 0) AS DECIMAL(14,2))
FROM alive a LEFT JOIN per p ON a.id = p.account_id
"""

ENCODE_JSON_MESSAGES = f"""
WITH {ACCOUNT_CHANGES}
SELECT CAST(id AS VARCHAR), json_object('id', id, 'full_name', after::JSON->>'full_name',
       'age', TRY_CAST(after::JSON->>'age' AS INTEGER))::VARCHAR
FROM alive
"""

PUBLISH_LOG_FOLDER = """
SELECT DISTINCT NULL::BLOB AS key, after, 'accounts.out' FROM (
  SELECT DISTINCT lsn, after FROM cdc_feed
  WHERE source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'accounts')
"""

CDC_STREAM_REPLICATE = f"""
WITH {ACCOUNT_CHANGES}
SELECT id, after::JSON->>'full_name', after::JSON->>'email', TRY_CAST(after::JSON->>'salary' AS DECIMAL(10,2)), lsn
FROM alive
"""

ACCOUNTS_NOT_NULL_VIOLATIONS = f"""
WITH {ACCOUNT_CHANGES}
SELECT 'id', id, lsn FROM alive WHERE id IS NULL
UNION ALL
SELECT 'full_name', id, lsn FROM alive WHERE after::JSON->>'full_name' IS NULL
"""

# First failing check per distinct change; keys per keyed table.
CDC_FEED_REJECTS = """
WITH f AS (SELECT DISTINCT lsn, source_db, schema_name, table_name, op, before, after FROM cdc_feed),
k AS (
  SELECT *, CASE
    WHEN source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'accounts' THEN 'id'
    WHEN source_db = 'shop' AND schema_name = 'shop' AND table_name = 'order_status' THEN 'order_id'
    WHEN source_db = 'mssql_ops' AND schema_name = 'dbo' AND table_name = 'devices' THEN 'device_id'
  END AS key_name,
  after IS NOT NULL AND NOT coalesce(json_valid(after) AND json_type(after) = 'OBJECT', false) AS bad_after,
  before IS NOT NULL AND NOT coalesce(json_valid(before) AND json_type(before) = 'OBJECT', false) AS bad_before
  FROM f
),
r AS (
  SELECT *, CASE
    WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
    WHEN op IN ('r', 'c', 'u') AND after IS NULL THEN 'missing_after'
    WHEN op IN ('u', 'd') AND before IS NULL THEN 'missing_before'
    WHEN bad_after THEN 'bad_after'
    WHEN bad_before THEN 'bad_before'
    WHEN key_name IS NOT NULL AND coalesce(TRY_CAST(json_extract_string(after, '$.' || key_name) AS BIGINT),
                                           TRY_CAST(json_extract_string(before, '$.' || key_name) AS BIGINT)) IS NULL
      THEN 'missing_key'
  END AS reason
  FROM k
)
SELECT lsn, source_db, schema_name, table_name, op, reason FROM r WHERE reason IS NOT NULL
"""

# Declared: id bigint not null, full_name not null, age int, salary decimal(10,2),
# is_active boolean default true, updated_at timestamp.  Absent -> default,
# explicit null stays null, unconvertible -> null and a reject.
CONFORM_ACCOUNTS = """
WITH a AS (
  SELECT DISTINCT lsn, after::JSON AS j FROM cdc_feed
  WHERE source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'accounts' AND after IS NOT NULL
),
v AS (
  SELECT lsn,
    json_exists(j, '$.id') AS p_id, json_type(j, '$.id') = 'NULL' AS n_id, TRY_CAST(j->>'id' AS BIGINT) AS id,
    json_exists(j, '$.full_name') AS p_fn, json_type(j, '$.full_name') = 'NULL' AS n_fn, j->>'full_name' AS full_name,
    json_exists(j, '$.age') AS p_age, json_type(j, '$.age') = 'NULL' AS n_age, TRY_CAST(j->>'age' AS INTEGER) AS age,
    json_exists(j, '$.salary') AS p_sal, json_type(j, '$.salary') = 'NULL' AS n_sal,
      TRY_CAST(j->>'salary' AS DECIMAL(10,2)) AS salary,
    json_exists(j, '$.is_active') AS p_act, json_type(j, '$.is_active') = 'NULL' AS n_act,
      CASE WHEN json_type(j, '$.is_active') = 'BOOLEAN' THEN (j->>'is_active')::BOOLEAN END AS is_active,
    json_exists(j, '$.updated_at') AS p_upd, json_type(j, '$.updated_at') = 'NULL' AS n_upd,
      TRY_CAST(j->>'updated_at' AS TIMESTAMPTZ) AS updated_at
  FROM a
)
SELECT lsn,
  CASE WHEN p_id THEN id END,
  CASE WHEN p_fn THEN full_name END,
  CASE WHEN p_age THEN age END,
  CASE WHEN p_sal THEN salary END,
  CASE WHEN p_act THEN is_active ELSE true END,
  CASE WHEN p_upd THEN updated_at END,
  CASE
    WHEN NOT p_id OR id IS NULL THEN 'id'
    WHEN NOT p_fn OR full_name IS NULL THEN 'full_name'
    WHEN p_age AND NOT n_age AND age IS NULL THEN 'age'
    WHEN p_sal AND NOT n_sal AND salary IS NULL THEN 'salary'
    WHEN p_act AND NOT n_act AND is_active IS NULL THEN 'is_active'
    WHEN p_upd AND NOT n_upd AND updated_at IS NULL THEN 'updated_at'
  END
FROM v
"""

KEYED_CHANGES = """c AS (
  SELECT DISTINCT lsn, tx_id, table_name, CASE WHEN op <> 'd' THEN after END AS row_json,
         CAST(coalesce(after, before)::JSON->>(CASE table_name WHEN 'accounts' THEN 'id' WHEN 'devices' THEN 'device_id' ELSE 'order_id' END) AS BIGINT) AS k
  FROM cdc_feed WHERE table_name IN ('accounts', 'devices', 'order_status')
)"""

DB_SNAPSHOT_LOAD = f"""
WITH {KEYED_CHANGES},
e AS (SELECT DISTINCT table_name, row_key AS k, row_json, snapshot_lsn AS lsn FROM db_snapshot_rows JOIN db_snapshot_splits USING (split_id)),
later AS (
  SELECT table_name, k, row_json, lsn FROM c WHERE k IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM db_snapshot_splits s WHERE s.table_name = c.table_name AND k >= key_from AND k < key_to AND lsn <= snapshot_lsn)
),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, k ORDER BY lsn DESC) AS n FROM (SELECT * FROM e UNION ALL SELECT * FROM later))
SELECT table_name, k, row_json, lsn FROM r WHERE n = 1 AND row_json IS NOT NULL
"""

REPLICA_AGAINST_EXPORT = f"""
WITH {KEYED_CHANGES},
f AS (
  SELECT split_id, c.table_name, k, arg_max(struct_pack(j := row_json), lsn).j AS f FROM c JOIN db_snapshot_splits s
  ON s.table_name = c.table_name AND k >= key_from AND k < key_to AND lsn <= snapshot_lsn GROUP BY ALL
),
e AS (SELECT DISTINCT split_id, table_name, row_key AS k, row_json AS e FROM db_snapshot_rows JOIN db_snapshot_splits USING (split_id)),
b AS (SELECT split_id, table_name, k, e, f FROM e FULL JOIN (SELECT * FROM f WHERE f IS NOT NULL) USING (split_id, table_name, k)),
d AS (SELECT *, unnest(list_distinct(json_keys(e) || json_keys(f))) AS field FROM b WHERE e IS NOT NULL AND f IS NOT NULL)
SELECT split_id, table_name, k, CASE WHEN f IS NULL THEN 'missing' ELSE 'extra' END, NULL, NULL, NULL FROM b WHERE e IS NULL OR f IS NULL
UNION ALL
SELECT split_id, table_name, k, 'different', field, e->>('$."' || field || '"'), f->>('$."' || field || '"') FROM d
WHERE e->>('$."' || field || '"') IS DISTINCT FROM f->>('$."' || field || '"')
"""

CDC_PUBLISH_DAILY = f"""
WITH {KEYED_CHANGES},
l AS (SELECT DISTINCT lsn, tx_id, commit_ts FROM cdc_feed),
t AS (SELECT tx_id, min(lsn) AS a, max(lsn) AS z FROM l GROUP BY tx_id),
o AS (
  SELECT lsn, max(commit_ts) OVER w AS latest, sum(CAST(lsn = a AS INTEGER) - CAST(lsn = z AS INTEGER)) OVER w AS unfinished
  FROM l JOIN t USING (tx_id) WINDOW w AS (ORDER BY lsn)
),
cuts AS (SELECT CAST(latest AT TIME ZONE 'UTC' AS DATE) AS day, max(lsn) AS cut FROM o WHERE unfinished = 0 GROUP BY 1),
p AS (SELECT c.*, (SELECT min(day) FROM cuts WHERE cut >= c.lsn) AS day FROM c WHERE k IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, table_name, k ORDER BY lsn DESC) AS n FROM p)
SELECT day, table_name, k, cut, row_json FROM r JOIN cuts USING (day) WHERE n = 1
"""
