"""DuckDB SQL stating what the catalog audit jobs return, over the same landed tables."""

_INVENTORY = """
inv AS (
  SELECT o.id, o.name, s.name AS schema_name, d.name AS database_name, r.name AS owner_name,
         c.name AS cluster_name, cn.name AS connection_name, coalesce(o.size, c.size) AS size, o.comment, o.owner_id
  FROM catalog_objects o
  JOIN (SELECT DISTINCT id, name, parent_id FROM catalog_dims WHERE kind = 'schema') s ON o.schema_id = s.id
  JOIN (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'database') d ON s.parent_id = d.id
  JOIN (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'role') r ON o.owner_id = r.id
  LEFT JOIN (SELECT DISTINCT id, name, size FROM catalog_dims WHERE kind = 'cluster') c ON o.cluster_id = c.id
  LEFT JOIN (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'connection') cn ON o.connection_id = cn.id
  WHERE o.object_type = 'source'
)
"""

OBJECT_INVENTORY = f"""
WITH {_INVENTORY}
SELECT id, name, schema_name, database_name, owner_name, cluster_name, connection_name, size, comment FROM inv
"""

INDEX_INVENTORY = """
SELECT id, name,
  (SELECT min(r.name) FROM catalog_objects r WHERE r.id = i.on_id) AS relation,
  (SELECT min(r.object_type) FROM catalog_objects r WHERE r.id = i.on_id) AS relation_type,
  (SELECT list(c.name ORDER BY list_position(i.index_positions, c.position)) FROM object_columns c
   WHERE c.object_id = i.on_id AND list_contains(i.index_positions, c.position)) AS key_columns,
  (SELECT min(d.name) FROM catalog_dims d WHERE d.kind = 'cluster' AND d.id = i.cluster_id) AS cluster, created_at
FROM catalog_objects i WHERE object_type = 'index'
"""

FILTER_OBJECTS = f"""
WITH {_INVENTORY}
SELECT id, name, schema_name, database_name, owner_id FROM inv
WHERE database_name = 'analytics' AND name LIKE '%_src%'
  AND owner_id IN (SELECT 'u' || i FROM range(1, 31) t(i))
"""

UPSTREAM_TABLES = """
SELECT id, name, source_type,
  coalesce(upstream_topic, CASE WHEN upstream_schema IS NOT NULL AND upstream_table IS NOT NULL
                                THEN upstream_schema || '.' || upstream_table END)
FROM catalog_objects WHERE object_type = 'source'
"""

COLUMN_DICTIONARY = """
SELECT c.object_id, o.name, c.position, c.name, c.type, c.nullable, c.default_expr, c.comment
FROM object_columns c JOIN catalog_objects o ON c.object_id = o.id
ORDER BY c.object_id, c.position
"""

INDEX_COVERAGE = """
WITH idx AS (SELECT id, name, on_id, unnest(list_distinct(index_positions)) AS pos FROM catalog_objects WHERE object_type = 'index')
SELECT c.object_id, c.position, c.name, idx.id, idx.name
FROM object_columns c JOIN idx ON c.object_id = idx.on_id AND c.position = idx.pos
ORDER BY c.object_id, c.position, idx.id
"""

SUBSOURCES = """
WITH e AS (SELECT DISTINCT object_id, referenced_object_id FROM object_edges)
SELECT s.id, s.name, c.id, c.name, c.object_type, c.upstream_schema, c.upstream_table
FROM e JOIN catalog_objects s ON e.referenced_object_id = s.id AND s.object_type = 'source'
       JOIN catalog_objects c ON e.object_id = c.id AND c.object_type IN ('source', 'table')
"""

SOURCE_REFERENCES = """
SELECT o.id, o.name, o.upstream_schema, o.upstream_table,
  coalesce((SELECT list(c.name ORDER BY c.position) FROM object_columns c WHERE c.object_id = o.id), [])
FROM catalog_objects o
WHERE o.object_type = 'source' AND o.upstream_schema IS NOT NULL AND o.upstream_table IS NOT NULL
"""

# Letter -> privilege name, as used in access lists.
_LETTERS = """
letters(l, p) AS (VALUES ('r', 'SELECT'), ('a', 'INSERT'), ('w', 'UPDATE'), ('d', 'DELETE'), ('C', 'CREATE'),
  ('U', 'USAGE'), ('R', 'CREATEROLE'), ('B', 'CREATEDB'), ('N', 'CREATECLUSTER'), ('P', 'CREATENETWORKPOLICY'))
"""

DEFAULT_GRANTS = f"""
WITH {_LETTERS},
roles AS (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'role'),
d AS (SELECT *, row_number() OVER () AS rid FROM default_privileges),
x AS (SELECT d.*, unnest(string_split(d.privileges, '')) AS l FROM d)
SELECT x.object_type, x.grantee_id, CASE WHEN x.grantee_id = 'p' THEN 'PUBLIC' ELSE g.name END, t.name,
       x.database_id, x.schema_id, letters.p
FROM x LEFT JOIN roles g ON x.grantee_id = g.id LEFT JOIN roles t ON x.role_id = t.id
LEFT JOIN letters ON x.l = letters.l
WHERE x.l <> ''
"""

_ACL = f"""
{_LETTERS},
items AS (
  SELECT id AS object_id, unnest(privileges) AS item, generate_subscripts(privileges, 1) AS pos FROM catalog_objects
),
parsed AS (
  SELECT object_id, pos, item,
    CASE WHEN strpos(item, '=') > 0 THEN CASE WHEN split_part(item, '=', 1) = '' THEN 'PUBLIC' ELSE split_part(item, '=', 1) END END AS grantee,
    CASE WHEN strpos(item, '/') > 0 THEN regexp_extract(item, '/([^/]*)$', 1) END AS grantor,
    CASE WHEN strpos(item, '=') > 0 THEN regexp_extract(item, '^[^=]*=([^/]*)', 1) END AS lt,
    strpos(item, '=') > 0 AND strpos(item, '/') > 0 AS wellformed
  FROM items
),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_id, grantee ORDER BY pos DESC) AS rn FROM parsed) WHERE rn = 1),
named AS (
  SELECT win.object_id, win.grantee, win.grantor, win.wellformed, win.item,
    coalesce(list(letters.p ORDER BY s.i) FILTER (WHERE letters.p IS NOT NULL), []) AS privileges,
    string_agg(s.ch, '' ORDER BY s.i) FILTER (WHERE s.ch IS NOT NULL AND s.ch <> '' AND letters.p IS NULL) AS unknown,
    strpos(win.item, '=') > 0 AS has_eq, strpos(win.item, '/') > 0 AS has_slash
  FROM win
  LEFT JOIN (SELECT object_id, grantee, unnest(string_split(coalesce(lt, ''), '')) AS ch,
                    generate_subscripts(string_split(coalesce(lt, ''), ''), 1) AS i FROM win) s
    ON s.object_id = win.object_id AND s.grantee IS NOT DISTINCT FROM win.grantee
  LEFT JOIN letters ON s.ch = letters.l
  GROUP BY ALL
)
"""

ACL_BY_GRANTEE = f"""
WITH {_ACL}
SELECT object_id, grantee, grantor, privileges,
  CASE WHEN NOT has_eq THEN 'missing ''=''' WHEN NOT has_slash THEN 'missing ''/'''
       WHEN unknown IS NOT NULL THEN 'unknown privilege letters: ' || unknown END
FROM named
"""

GRANT_DRIFT = f"""
WITH {_ACL},
held AS (SELECT object_id, grantee, unnest(privileges) AS privilege FROM named),
d AS (SELECT DISTINCT grantee_id, object_id, privilege FROM declared_grants)
SELECT d.grantee_id, d.object_id, d.privilege, d.object_id NOT IN (SELECT id FROM catalog_objects)
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM held h WHERE h.object_id = d.object_id AND h.grantee = d.grantee_id AND h.privilege = d.privilege)
"""

NETWORK_POLICY_RULES = """
WITH p AS (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'network_policy')
SELECT p.id, p.name,
  coalesce((SELECT to_json(list(json_object('name', r.rule_name, 'action', r.action, 'direction', r.direction,
                                            'address', r.address) ORDER BY r.rule_name))::VARCHAR
            FROM network_rules r WHERE r.policy_id = p.id), '[]')
FROM p
"""

DEPENDENCIES = """
WITH e AS (SELECT DISTINCT object_id, referenced_object_id FROM object_edges),
b AS (SELECT DISTINCT * FROM (
  SELECT object_id, referenced_object_id AS related_id, 'uses' AS direction FROM e
  UNION ALL SELECT referenced_object_id, object_id, 'used_by' FROM e))
SELECT b.object_id, b.related_id, b.direction, o.name, o.object_type FROM b LEFT JOIN catalog_objects o ON b.related_id = o.id
"""

LINEAGE_TRANSITIVE = """
WITH RECURSIVE e AS (SELECT DISTINCT object_id, referenced_object_id FROM object_edges WHERE object_id <> referenced_object_id),
r(object_id, ancestor_id, depth) AS (
  SELECT object_id, referenced_object_id, 1 FROM e
  UNION
  SELECT r.object_id, e.referenced_object_id, r.depth + 1 FROM r JOIN e ON r.ancestor_id = e.object_id WHERE r.depth < 40)
SELECT object_id, ancestor_id, min(depth) FROM r GROUP BY ALL
"""

DROP_IMPACT = """
WITH RECURSIVE e AS (SELECT DISTINCT object_id, referenced_object_id FROM object_edges),
r(object_id, ancestor_id, depth) AS (
  SELECT object_id, referenced_object_id, 1 FROM e
  UNION
  SELECT r.object_id, e.referenced_object_id, r.depth + 1 FROM r JOIN e ON r.ancestor_id = e.object_id WHERE r.depth < 40),
reach AS (SELECT DISTINCT object_id, ancestor_id FROM r)
SELECT o.id, o.object_type,
  (SELECT count(*) FROM e WHERE e.referenced_object_id = o.id),
  (SELECT count(*) FROM reach WHERE reach.ancestor_id = o.id)
FROM catalog_objects o
"""

OBJECTS_PER_OWNER = """
SELECT o.owner_id, o.object_type, r.name, count(*)
FROM catalog_objects o LEFT JOIN (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'role') r ON o.owner_id = r.id
GROUP BY ALL
"""

ASSERT_NOT_NULL = """
SELECT 'id', count(*) FILTER (WHERE id IS NULL) FROM catalog_objects
UNION ALL SELECT 'owner_id', count(*) FILTER (WHERE owner_id IS NULL) FROM catalog_objects
UNION ALL SELECT 'cluster_id', count(*) FILTER (WHERE cluster_id IS NULL) FROM catalog_objects
UNION ALL SELECT 'comment', count(*) FILTER (WHERE comment IS NULL) FROM catalog_objects
"""

KEYED_INDEX = """
SELECT id, schema_id, name, object_type FROM catalog_objects
"""

SINK_KEY_VIOLATIONS = """
SELECT object_id, name, count(*) FROM object_columns GROUP BY ALL HAVING count(*) > 1
"""

# Follows the edges once with all clusters up and once without each cluster.
CLUSTER_OUTAGE_IMPACT = """
WITH RECURSIVE c AS (SELECT DISTINCT cluster_id FROM catalog_objects WHERE cluster_id IS NOT NULL),
r AS (
  SELECT id AS sink_id, down, id AS node FROM catalog_objects, (SELECT cluster_id AS down FROM c UNION ALL SELECT '')
  WHERE object_type = 'sink' AND cluster_id IS DISTINCT FROM down
  UNION
  SELECT r.sink_id, r.down, e.referenced_object_id FROM r JOIN object_edges e ON e.object_id = r.node
  LEFT JOIN catalog_objects o ON o.id = e.referenced_object_id WHERE o.cluster_id IS DISTINCT FROM r.down
)
SELECT c.cluster_id, d.name, r.sink_id, r.node FROM r JOIN catalog_objects s ON s.id = r.node AND s.object_type = 'source' CROSS JOIN c
LEFT JOIN (SELECT DISTINCT id, name FROM catalog_dims WHERE kind = 'cluster') d ON d.id = c.cluster_id
WHERE r.down = '' AND (r.sink_id, c.cluster_id, r.node) NOT IN (SELECT (sink_id, down, node) FROM r)
"""

DATABASE_DRIFT = """
WITH t AS (
  SELECT d.name AS db, s.name AS schema_name, o.name AS relation_name, k.name AS column_name, k.type || if(k.nullable, '', ' not null') AS def
  FROM object_columns k JOIN catalog_objects o ON o.id = k.object_id
  JOIN catalog_dims s ON s.kind = 'schema' AND s.id = o.schema_id JOIN catalog_dims d ON d.kind = 'database' AND d.id = s.parent_id
), g AS (
  SELECT schema_name, relation_name, column_name, coalesce(list_sort(list(DISTINCT def) FILTER (db = 'main')), []) AS m,
    coalesce(list_sort(list(DISTINCT def) FILTER (db = 'staging')), []) AS s
  FROM t WHERE db IN ('main', 'staging') GROUP BY ALL
)
SELECT * FROM g WHERE m <> s
"""
