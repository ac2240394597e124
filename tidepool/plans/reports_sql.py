"""DuckDB SQL stating what the history, access and supplier jobs return, over the same landed tables."""

ACCOUNTS_HISTORY = """
WITH c AS (
  SELECT DISTINCT lsn, commit_ts, op, before::JSON AS b, after::JSON AS a FROM cdc_feed
  WHERE source_db = 'pg_main' AND schema_name = 'public' AND table_name = 'accounts'
), s AS (
  SELECT coalesce(TRY_CAST(a->>'id' AS BIGINT), TRY_CAST(b->>'id' AS BIGINT)) AS id, lsn, commit_ts,
    CASE WHEN op <> 'd' AND a IS NOT NULL THEN {'full_name': a->>'full_name', 'email': a->>'email',
      'salary': TRY_CAST(a->>'salary' AS DECIMAL(10,2)), 'is_active': TRY_CAST(a->>'is_active' AS BOOLEAN)} END AS v FROM c
), t AS (SELECT *, lag(v) OVER (PARTITION BY id ORDER BY lsn) AS p FROM s WHERE id IS NOT NULL),
u AS (SELECT *, lead(lsn) OVER w AS to_lsn, lead(commit_ts) OVER w AS valid_to FROM t WHERE v IS DISTINCT FROM p WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT id, v.full_name, v.email, v.salary, v.is_active, lsn, commit_ts, to_lsn, valid_to FROM u WHERE v IS NOT NULL
"""

# Order messages that count, once each.
ORDER_MESSAGES = """
m AS (
  SELECT DISTINCT decode(key) AS k, "offset" AS o, partition AS p, timestamp AS ts, value IS NULL AS gone, TRY_CAST(decode(value) AS JSON) AS v
  FROM message_log WHERE topic = 'shop.orders' AND key IS NOT NULL AND (value IS NULL OR json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT')
)
"""

ORDER_STATUS_MOVES = f"""
WITH {ORDER_MESSAGES}, s AS (
  SELECT k, o, p, max(ts) OVER (PARTITION BY k ORDER BY o, p) AS seen,
    CASE WHEN gone THEN 'deleted' ELSE coalesce(lower(trim(v->>'status')), 'unknown') END AS status FROM m
), b AS (SELECT *, lag(status) OVER (PARTITION BY k ORDER BY o, p) AS prev FROM s),
t AS (SELECT status, prev, seen, lag(seen) OVER (PARTITION BY k ORDER BY o, p) AS since FROM b WHERE prev IS DISTINCT FROM status)
SELECT prev, status, count(*), avg(epoch_us(seen) - epoch_us(since)) / 1e6, max(epoch_us(seen) - epoch_us(since)) / 1e6 FROM t WHERE since IS NOT NULL GROUP BY ALL
"""

ORDERS_TIER_WHEN_PLACED = f"""
WITH {ORDER_MESSAGES}, placed AS (
  SELECT k, ts, TRY_CAST(v->>'customer_id' AS BIGINT) AS customer, TRY_CAST(v->>'amount_cents' AS BIGINT) AS amount FROM m
  WHERE NOT gone QUALIFY row_number() OVER (PARTITION BY k ORDER BY o, p) = 1
), c AS (
  SELECT DISTINCT TRY_CAST(decode(key)::JSON->>'id' AS BIGINT) AS id, "offset" AS o, partition AS p, timestamp AS ts, TRY_CAST(decode(value) AS JSON)->'after'->>'tier' AS tier
  FROM message_log WHERE topic = 'shop.customers.cdc' AND (value IS NULL OR json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT')
)
SELECT k, any_value(placed.ts), any_value(customer), any_value(amount), (arg_max({{'t': tier}}, (o, p)) FILTER (o IS NOT NULL)).t
FROM placed LEFT JOIN c ON id = customer AND c.ts <= placed.ts GROUP BY k
"""

# Each grantee's last well-formed access item per object, by privilege name.
HELD = """
letters AS (SELECT unnest(['r', 'a', 'w', 'd', 'U', 'C', 'R', 'B', 'N', 'P']) AS letter,
  unnest(['SELECT', 'INSERT', 'UPDATE', 'DELETE', 'USAGE', 'CREATE', 'CREATEROLE', 'CREATEDB', 'CREATECLUSTER', 'CREATENETWORKPOLICY']) AS privilege),
items AS (SELECT id, object_type, unnest(privileges) AS item, generate_subscripts(privileges, 1) AS place FROM catalog_objects),
last AS (
  SELECT id, object_type, split_part(item, '=', 1) AS grantee, split_part(split_part(item, '=', 2), '/', 1) AS own FROM items WHERE item LIKE '%=%/%'
  QUALIFY row_number() OVER (PARTITION BY id, split_part(item, '=', 1) ORDER BY place DESC) = 1
),
held AS (SELECT DISTINCT id, object_type, grantee, privilege FROM last JOIN letters ON contains(own, letter))
"""

EFFECTIVE_ACCESS = f"""
WITH RECURSIVE {HELD}, roles AS (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'role' AND id <> 'p'),
reach AS (
  SELECT id AS role, id AS grantee, [id] AS path FROM roles
  UNION ALL
  SELECT role, role_id, list_append(path, role_id) FROM reach JOIN (SELECT DISTINCT role_id, member FROM role_members) ON member = grantee WHERE NOT list_contains(path, role_id)
), ways AS (SELECT role, grantee, min(len(path) - 1) AS steps FROM reach GROUP BY ALL UNION ALL SELECT id, '', 0 FROM roles)
SELECT role, any_value(name), held.id, privilege, min(steps) FROM ways JOIN held USING (grantee) JOIN roles ON role = roles.id GROUP BY role, held.id, privilege
"""

INVALID_PRIVILEGES = f"""
WITH {HELD}, g AS (
  SELECT 'actual' AS origin, object_type, id, grantee, privilege FROM held
  UNION ALL SELECT 'declared', coalesce(o.object_type, d.object_type), d.object_id, grantee_id, privilege FROM declared_grants d LEFT JOIN catalog_objects o ON o.id = d.object_id
  UNION ALL SELECT 'default', object_type, NULL, grantee_id, privilege FROM default_privileges JOIN letters ON contains(privileges, letter)
)
SELECT DISTINCT origin, object_type, id, CASE WHEN grantee IN ('', 'p') THEN 'PUBLIC' ELSE grantee END, privilege FROM g
WHERE NOT coalesce(CASE WHEN object_type = 'table' THEN privilege IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
  WHEN object_type IN ('view', 'materialized-view', 'source') THEN privilege = 'SELECT'
  WHEN object_type IN ('type', 'secret', 'connection') THEN privilege = 'USAGE'
  WHEN object_type IN ('database', 'schema', 'cluster') THEN privilege IN ('USAGE', 'CREATE') END, false)
"""

ENVIRONMENT_INVENTORY = """
WITH d AS (SELECT DISTINCT * FROM catalog_dims),
s AS (SELECT s.id, s.name, b.id AS db, b.name AS db_name FROM d s JOIN d b ON s.kind = 'schema' AND b.kind = 'database' AND b.id = s.parent_id)
SELECT kind, id, name, NULL, NULL, NULL, (SELECT count(*) FROM catalog_objects o JOIN s ON s.id = o.schema_id WHERE s.db = d.id) FROM d WHERE kind = 'database'
UNION ALL SELECT 'schema', id, name, NULL, db_name, NULL, (SELECT count(*) FROM catalog_objects o WHERE o.schema_id = s.id) FROM s
UNION ALL SELECT kind, id, name, NULL, NULL, NULL, (SELECT count(*) FROM catalog_objects o WHERE o.owner_id = d.id) FROM d WHERE kind = 'role' AND id <> 'p'
UNION ALL SELECT kind, id, name, NULL, NULL, size, (SELECT count(*) FROM catalog_objects o WHERE o.cluster_id = d.id) FROM d WHERE kind = 'cluster'
UNION ALL SELECT d.kind, d.id, d.name, s.name, s.db_name, NULL, (SELECT count(*) FROM catalog_objects o WHERE o.connection_id = d.id) FROM d JOIN s ON s.id = d.parent_id WHERE kind = 'connection'
"""

LOCAL_SUPPLIER_REVENUE = """
SELECT r_name, n_name, year(o_orderdate) AS y, count(*), sum(l_extendedprice::DOUBLE * (1 - l_discount::DOUBLE))
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey AND s_nationkey = c_nationkey
JOIN nation ON n_nationkey = s_nationkey JOIN region ON r_regionkey = n_regionkey WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""

APP_LOG_LATENCY = r"""
WITH m AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS service,
    regexp_extract(TRY(decode(value)), '^\s*(\w+) (\d{4}-\d\d-\d\d)T[0-9:.]+Z request took (\d+) ms\s*$', ['level', 'day', 'ms']) AS x
  FROM message_log WHERE topic = 'app.logs' AND value IS NOT NULL
), n AS (
  SELECT service, x.day::DATE AS day, upper(x.level) = 'ERROR' AS bad, x.ms::BIGINT AS ms,
    row_number() OVER (PARTITION BY service, x.day ORDER BY x.ms::BIGINT) AS place, count(*) OVER (PARTITION BY service, x.day) AS total
  FROM m WHERE x.ms <> ''
)
SELECT service, day, count(*), count(*) FILTER (bad), max(ms) FILTER (place = (total + 1) // 2), max(ms) FILTER (place = (total * 99 + 99) // 100), max(ms) FROM n GROUP BY ALL
"""

DEFAULT_GRANT_GAPS = """
WITH names(letter, privilege) AS (VALUES ('r', 'SELECT'), ('a', 'INSERT'), ('w', 'UPDATE'), ('d', 'DELETE'), ('U', 'USAGE'), ('C', 'CREATE'),
  ('R', 'CREATEROLE'), ('B', 'CREATEDB'), ('N', 'CREATECLUSTER'), ('P', 'CREATENETWORKPOLICY')),
items AS (SELECT id, unnest(privileges) AS item, generate_subscripts(privileges, 1) AS place FROM catalog_objects),
held AS (
  SELECT id, split_part(item, '=', 1) AS grantee, arg_max(split_part(split_part(item, '=', 2), '/', 1), place) AS letters
  FROM items WHERE item LIKE '%=%/%' GROUP BY ALL
), due AS (
  SELECT DISTINCT o.id, if(r.grantee_id = 'p', '', r.grantee_id) AS grantee, n.letter, n.privilege, o.object_type
  FROM catalog_objects o LEFT JOIN catalog_dims s ON s.kind = 'schema' AND s.id = o.schema_id
  JOIN default_privileges r ON r.object_type = o.object_type AND r.role_id IN ('p', o.owner_id)
    AND (r.database_id IS NULL OR r.database_id = s.parent_id) AND (r.schema_id IS NULL OR r.schema_id = o.schema_id)
  JOIN names n ON contains(r.privileges, n.letter)
)
SELECT due.id, if(due.grantee = '', 'PUBLIC', due.grantee), privilege, object_type FROM due LEFT JOIN held ON held.id = due.id AND held.grantee = due.grantee
WHERE NOT coalesce(contains(held.letters, due.letter), false)
"""
