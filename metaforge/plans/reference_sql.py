"""SQL statements of what the jobs return, for DuckDB over the same tables.

Each input table is a view under its own name. The statements restate the
semantics of a job independently of its DataFrame code and serve as its test
oracle; they are not used to run the jobs.
"""

from __future__ import annotations

from metaforge.operators.semantic import YEARLY_REVENUE_SQL

# Shared fragments --------------------------------------------------------------

_ESC = "replace(replace({x}, '%', '%25'), '/', '%2F')"


def _esc(x: str) -> str:
    return _ESC.format(x=x)


_SCHEME = "(SELECT id FROM catalog_schemes WHERE label = '{label}')"

_STAGE_TABLES = """
SELECT t.table_schema, t.table_name
FROM info_tables t
WHERE t.table_schema IN (SELECT stage_schema FROM load_config)
  AND NOT starts_with(t.table_name, 'VW')"""

_PUBLISH_CTES = f"""
ids AS (SELECT path, min(id) AS sid FROM catalog_assets GROUP BY path),
sch AS (SELECT {_SCHEME.format(label='Source Systems')} AS s),
coll0 AS (
  SELECT stage_schema AS schema, max('Loading type: ' || load_type) AS description,
         'schemes/' || (SELECT s FROM sch) || '/collections/' || {_esc('stage_schema')} AS path
  FROM load_config GROUP BY stage_schema),
coll AS (SELECT coll0.*, coalesce(ids.sid, sha256(coll0.path)) AS id
         FROM coll0 LEFT JOIN ids USING (path)),
cls0 AS (
  SELECT t.table_schema AS schema, t.table_name AS tbl, coll.id AS parent,
         coll.path || '/classifiers/' || {_esc('t.table_name')} AS path
  FROM ({_STAGE_TABLES}) t JOIN coll ON coll.schema = t.table_schema),
cls AS (SELECT cls0.*, coalesce(ids.sid, sha256(cls0.path)) AS id
        FROM cls0 LEFT JOIN ids USING (path)),
att0 AS (
  SELECT c.column_name AS label, c.ordinal_position AS sort_order, cls.id AS parent,
         cls.path || '/attributes/' || {_esc('c.column_name')} AS path
  FROM info_columns c JOIN cls ON cls.schema = c.table_schema AND cls.tbl = c.table_name),
att AS (SELECT att0.*, coalesce(ids.sid, sha256(att0.path)) AS id
        FROM att0 LEFT JOIN ids USING (path))"""

_COLLECTIONS = """
SELECT path, id, 'Collection' AS asset_type, schema AS label, description,
       'WORKING' AS status, (SELECT s FROM sch) AS in_scheme FROM coll"""
_CLASSIFIERS = """
SELECT path, id, 'UmlClass' AS asset_type, tbl AS label, 'Stage table' AS description,
       'WORKING' AS status, parent AS parent_id, parent AS in_collection,
       (SELECT s FROM sch) AS model_id FROM cls"""
_ATTRIBUTES = """
SELECT path, id, 'UmlAttribute' AS asset_type, label, CAST(NULL AS VARCHAR) AS description,
       'WORKING' AS status, parent AS parent_id, (SELECT s FROM sch) AS model_id, sort_order,
       'DRAFT' AS public_state, 'tenant-demo-01' AS tenant_id FROM att"""

_ASSET_COLS = ("id, asset_type, path, label, description, status, in_scheme, in_collection, "
               "parent_id, model_id, identifying, sort_order, public_state, tenant_id")

_INCOMING_ALL = f"""
SELECT id, asset_type, path, label, description, status, in_scheme,
       CAST(NULL AS VARCHAR) AS in_collection, CAST(NULL AS VARCHAR) AS parent_id,
       CAST(NULL AS VARCHAR) AS model_id, CAST(NULL AS INTEGER) AS sort_order,
       CAST(NULL AS VARCHAR) AS public_state, CAST(NULL AS VARCHAR) AS tenant_id
FROM ({_COLLECTIONS}) a
UNION ALL
SELECT id, asset_type, path, label, description, status, NULL, in_collection, parent_id,
       model_id, NULL, NULL, NULL FROM ({_CLASSIFIERS}) b
UNION ALL
SELECT id, asset_type, path, label, description, status, NULL, NULL, parent_id, model_id,
       sort_order, public_state, tenant_id FROM ({_ATTRIBUTES}) c"""

# Metadata ----------------------------------------------------------------------

SCAN_INFO_TABLES = "SELECT table_schema, table_name, table_type FROM info_tables"
SCAN_INFO_COLUMNS = ("SELECT table_schema, table_name, column_name, ordinal_position "
                     "FROM info_columns")
STAGE_SCHEMAS = """
SELECT stage_schema, stage_schema AS business_key, stage_schema AS label,
       'Loading type: ' || load_type AS description
FROM load_config"""
STAGE_TABLES = f"""
SELECT table_schema, table_name, table_name AS business_key, table_name AS label,
       'Stage table' AS description
FROM ({_STAGE_TABLES}) s"""
STAGE_COLUMNS = f"""
SELECT c.table_schema, c.table_name, c.column_name, c.column_name AS business_key,
       c.column_name AS label, c.ordinal_position AS "order"
FROM info_columns c
WHERE EXISTS (SELECT 1 FROM ({_STAGE_TABLES}) s
              WHERE s.table_schema = c.table_schema AND s.table_name = c.table_name)"""
RULE_SCHEMAS = """
SELECT DISTINCT business_rule_schema, business_rule_schema AS business_key,
       business_rule_schema AS label, 'Business Rules collection' AS description
FROM business_rules"""
ACCESS_LAYER_RULES = """
SELECT business_rule_schema, business_rule_name, business_rule_name AS business_key,
       business_rule_name AS label, 'Business Rule' AS description
FROM business_rules WHERE access_layer_load = 1"""
RULE_COLUMNS = """
SELECT c.table_schema, c.table_name, c.column_name, c.column_name AS business_key,
       c.column_name AS label, c.ordinal_position AS "order"
FROM info_columns c
WHERE EXISTS (SELECT 1 FROM business_rules r
              WHERE r.access_layer_load = 1 AND r.business_rule_schema = c.table_schema
                AND r.business_rule_name = c.table_name)"""
VIEW_NAME_MISMATCHES = """
SELECT table_schema, table_name, table_type, starts_with(table_name, 'VW') AS excluded_by_name
FROM info_tables
WHERE starts_with(table_name, 'VW') <> (table_type = 'VIEW')"""
LOAD_CONFIG_CONFLICTS = """
SELECT stage_schema, count(*) AS listings,
       list_sort(list(DISTINCT load_type) FILTER (WHERE load_type IS NOT NULL)) AS load_types,
       count(DISTINCT upper(trim(load_type))) > 1
         OR (count(load_type) > 0 AND count(load_type) < count(*)) AS conflicting
FROM load_config GROUP BY stage_schema HAVING count(*) > 1"""
RULES_WITHOUT_TABLES = """
SELECT DISTINCT r.business_rule_schema, r.business_rule_name,
       EXISTS (SELECT 1 FROM info_tables t WHERE t.table_schema = r.business_rule_schema
               AND t.table_name = r.business_rule_name) AS in_info_tables
FROM business_rules r
WHERE r.access_layer_load = 1
  AND NOT EXISTS (SELECT 1 FROM info_columns c WHERE c.table_schema = r.business_rule_schema
                  AND c.table_name = r.business_rule_name)"""
SCHEMA_INVENTORY = """
WITH per AS (SELECT table_schema, table_name, count(*) AS n FROM info_columns GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY table_schema
                                         ORDER BY n DESC, table_name) AS rn FROM per)
SELECT p.table_schema, count(*) AS tables, sum(p.n) AS columns,
       max(CASE WHEN rn = 1 THEN table_name END) AS widest_table,
       max(CASE WHEN rn = 1 THEN n END) AS widest_columns,
       p.table_schema IN (SELECT stage_schema FROM load_config) AS listed
FROM ranked p GROUP BY p.table_schema"""

# Catalog publishing ------------------------------------------------------------------

COLLECTION_ASSETS = f"WITH {_PUBLISH_CTES}\n{_COLLECTIONS}"
CLASSIFIER_ASSETS = f"WITH {_PUBLISH_CTES}\n{_CLASSIFIERS}"
ATTRIBUTE_ASSETS = f"WITH {_PUBLISH_CTES}\n{_ATTRIBUTES}"
UPSERT_ASSETS = f"""
WITH {_PUBLISH_CTES},
inc AS ({_ATTRIBUTES})
SELECT coalesce(e.id, i.id) AS id,
       coalesce(i.asset_type, e.asset_type) AS asset_type, coalesce(e.path, i.path) AS path,
       coalesce(i.label, e.label) AS label, coalesce(i.description, e.description) AS description,
       coalesce(i.status, e.status) AS status, e.in_scheme, e.in_collection,
       coalesce(i.parent_id, e.parent_id) AS parent_id, coalesce(i.model_id, e.model_id) AS model_id,
       e.identifying, coalesce(i.sort_order, e.sort_order) AS sort_order,
       coalesce(i.public_state, e.public_state) AS public_state,
       coalesce(i.tenant_id, e.tenant_id) AS tenant_id
FROM catalog_assets e FULL OUTER JOIN inc i ON e.path = i.path"""


def _differs(f: str) -> str:
    return f"(CASE WHEN i.{f} IS NOT NULL AND i.{f} IS DISTINCT FROM e.{f} THEN 1 ELSE 0 END)"


_OUTCOME_FIELDS = ["id", "asset_type", "label", "description", "status", "in_scheme",
                   "in_collection", "parent_id", "model_id", "sort_order", "public_state",
                   "tenant_id"]
UPSERT_OUTCOMES = f"""
WITH {_PUBLISH_CTES},
inc AS ({_INCOMING_ALL}),
j AS (SELECT i.path, i.asset_type, i.label, e.path AS epath,
             {' + '.join(_differs(f) for f in _OUTCOME_FIELDS)} AS changed
      FROM inc i LEFT JOIN catalog_assets e ON e.path = i.path)
SELECT path, asset_type,
       CASE WHEN label IS NULL THEN 'rejected' WHEN epath IS NULL THEN 'created'
            WHEN changed = 0 THEN 'unchanged' ELSE 'updated' END AS outcome,
       CASE WHEN label IS NOT NULL AND epath IS NOT NULL THEN changed ELSE 0 END
         AS changed_fields
FROM j"""
_MERGE_ALL = """
SELECT coalesce(e.id, i.id) AS id, coalesce(i.asset_type, e.asset_type) AS asset_type,
       coalesce(e.path, i.path) AS path, coalesce(i.label, e.label) AS label,
       coalesce(i.description, e.description) AS description,
       coalesce(i.status, e.status) AS status, coalesce(i.in_scheme, e.in_scheme) AS in_scheme,
       coalesce(i.in_collection, e.in_collection) AS in_collection,
       coalesce(i.parent_id, e.parent_id) AS parent_id, coalesce(i.model_id, e.model_id) AS model_id,
       e.identifying, coalesce(i.sort_order, e.sort_order) AS sort_order,
       coalesce(i.public_state, e.public_state) AS public_state,
       coalesce(i.tenant_id, e.tenant_id) AS tenant_id
FROM catalog_assets e FULL OUTER JOIN inc i ON e.path = i.path"""
SYNC_SOURCE_SYSTEMS = f"""
WITH {_PUBLISH_CTES},
inc AS ({_INCOMING_ALL})
{_MERGE_ALL}"""
REPUBLISH_SOURCE_SYSTEMS = f"""
WITH {_PUBLISH_CTES},
inc AS ({_INCOMING_ALL})
SELECT path, asset_type, 'unchanged' AS outcome, 0 AS changed_fields FROM inc"""
_RULE_CTES = f"""
ids AS (SELECT path, min(id) AS sid FROM catalog_assets GROUP BY path),
sch AS (SELECT {_SCHEME.format(label='Reporting')} AS s),
coll0 AS (
  SELECT DISTINCT business_rule_schema AS schema,
         'schemes/' || (SELECT s FROM sch) || '/collections/' || {_esc('business_rule_schema')}
           AS path
  FROM business_rules),
coll AS (SELECT coll0.*, coalesce(ids.sid, sha256(coll0.path)) AS id
         FROM coll0 LEFT JOIN ids USING (path)),
cls0 AS (
  SELECT DISTINCT r.business_rule_schema AS schema, r.business_rule_name AS tbl,
         coll.id AS parent,
         coll.path || '/classifiers/' || {_esc('r.business_rule_name')} AS path
  FROM business_rules r JOIN coll ON coll.schema = r.business_rule_schema
  WHERE r.access_layer_load = 1),
cls AS (SELECT cls0.*, coalesce(ids.sid, sha256(cls0.path)) AS id
        FROM cls0 LEFT JOIN ids USING (path)),
att0 AS (
  SELECT c.column_name AS label, c.ordinal_position AS sort_order, cls.id AS parent,
         cls.path || '/attributes/' || {_esc('c.column_name')} AS path
  FROM info_columns c JOIN cls ON cls.schema = c.table_schema AND cls.tbl = c.table_name),
att AS (SELECT att0.*, coalesce(ids.sid, sha256(att0.path)) AS id
        FROM att0 LEFT JOIN ids USING (path)),
inc AS (
  SELECT id, 'Collection' AS asset_type, path, schema AS label,
         'Business Rules collection' AS description, 'WORKING' AS status,
         (SELECT s FROM sch) AS in_scheme, CAST(NULL AS VARCHAR) AS in_collection,
         CAST(NULL AS VARCHAR) AS parent_id, CAST(NULL AS VARCHAR) AS model_id,
         CAST(NULL AS INTEGER) AS sort_order, CAST(NULL AS VARCHAR) AS public_state,
         CAST(NULL AS VARCHAR) AS tenant_id FROM coll
  UNION ALL
  SELECT id, 'UmlClass', path, tbl, 'Business Rule', 'WORKING', NULL, parent, parent,
         (SELECT s FROM sch), NULL, NULL, NULL FROM cls
  UNION ALL
  SELECT id, 'UmlAttribute', path, label, NULL, 'WORKING', NULL, NULL, parent,
         (SELECT s FROM sch), sort_order, 'DRAFT', 'tenant-demo-01' FROM att)"""
SYNC_BUSINESS_RULES = f"""
WITH {_RULE_CTES}
{_MERGE_ALL}"""

ORPHAN_ASSETS = """
SELECT id, asset_type, path, in_scheme AS missing_ref FROM catalog_assets a
WHERE asset_type = 'Collection' AND (in_scheme IS NULL OR in_scheme NOT IN (SELECT id FROM catalog_schemes))
UNION ALL
SELECT id, asset_type, path, in_collection FROM catalog_assets a
WHERE asset_type = 'UmlClass' AND (in_collection IS NULL OR in_collection NOT IN
      (SELECT id FROM catalog_assets WHERE asset_type = 'Collection'))
UNION ALL
SELECT id, asset_type, path, parent_id FROM catalog_assets a
WHERE asset_type = 'UmlAttribute' AND (parent_id IS NULL OR parent_id NOT IN
      (SELECT id FROM catalog_assets WHERE asset_type = 'UmlClass'))"""
DUPLICATE_ASSET_LABELS = """
WITH k AS (
  SELECT asset_type,
         CASE asset_type WHEN 'Collection' THEN in_scheme WHEN 'UmlClass' THEN in_collection
                         WHEN 'UmlAttribute' THEN parent_id END AS parent,
         upper(trim(label)) AS norm_label, label
  FROM catalog_assets)
SELECT asset_type, parent, norm_label, count(*) AS assets, list_sort(list(DISTINCT label)) AS labels
FROM k WHERE parent IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""
STAGE_CATALOG_DRIFT = f"""
WITH {_PUBLISH_CTES},
w AS (SELECT path, sort_order FROM att),
c AS (SELECT path, sort_order FROM catalog_assets
      WHERE asset_type = 'UmlAttribute' AND model_id = (SELECT s FROM sch))
SELECT coalesce(w.path, c.path) AS path,
       CASE WHEN c.path IS NULL THEN 'missing_in_catalog'
            WHEN w.path IS NULL THEN 'missing_in_warehouse' ELSE 'moved' END AS status,
       w.sort_order AS warehouse_order, c.sort_order AS catalog_order
FROM w FULL OUTER JOIN c ON w.path = c.path
WHERE w.path IS NULL OR c.path IS NULL OR w.sort_order IS DISTINCT FROM c.sort_order"""

# Data Vault ----------------------------------------------------------------------------

_M = _SCHEME.format(label="Business Model")
_LINEAGE = """
SELECT tt.transforms_to AS target_id, col.label AS stage_schema, cls.label AS stage_table,
       att.label AS stage_column
FROM transforms_to tt
JOIN transforms_from tf ON tf.resource_id = tt.resource_id
JOIN catalog_assets att ON att.id = tf.transforms_from AND att.asset_type = 'UmlAttribute'
JOIN catalog_assets cls ON cls.id = att.parent_id AND cls.asset_type = 'UmlClass'
JOIN catalog_assets col ON col.id = cls.in_collection AND col.asset_type = 'Collection'"""
_BUSINESS_ATTRS = f"""
SELECT a.id AS attribute_id, a.label AS attribute_label, o.id AS object_id,
       o.label AS object_label, c.id AS collection_id, coalesce(a.identifying, false) AS is_key
FROM catalog_assets a
JOIN catalog_assets o ON o.id = a.parent_id AND o.asset_type = 'UmlClass'
JOIN catalog_assets c ON c.id = o.in_collection AND c.asset_type = 'Collection'
WHERE a.asset_type = 'UmlAttribute' AND c.in_scheme = {_M}"""
_RELS = f"""
SELECT s.id AS association_id, s.name, s.has_domain AS domain_id, d.label AS domain_label,
       r.id AS range_id, r.label AS range_label
FROM catalog_associations s
JOIN catalog_assets r ON r.id = s.has_range AND r.asset_type = 'UmlClass'
LEFT JOIN catalog_assets d ON d.id = s.has_domain AND d.asset_type = 'UmlClass'
WHERE s.model_id = {_M} AND s._type = 'Relationship'"""

COLUMN_LINEAGE = _LINEAGE
BUSINESS_ATTRIBUTES = _BUSINESS_ATTRS
MODEL_RELATIONSHIPS = _RELS
BUSINESS_LINEAGE_REPORT = f"""
SELECT l.stage_schema, l.stage_table, l.stage_column, b.object_label, b.attribute_label, b.is_key
FROM ({_LINEAGE}) l JOIN ({_BUSINESS_ATTRS}) b ON b.attribute_id = l.target_id"""


def _key_loads(is_key: str) -> str:
    return f"""
SELECT l.stage_schema, l.stage_table, upper(b.object_label) AS obj,
       string_agg(l.stage_column, ',' ORDER BY l.stage_column) AS cols
FROM ({_BUSINESS_ATTRS}) b JOIN ({_LINEAGE}) l ON l.target_id = b.attribute_id
WHERE b.is_key = {is_key}
GROUP BY 1, 2, 3"""


HUB_LOADS_FROM_KEYS = f"""
SELECT stage_schema AS STAGE_SCHEMA, stage_table AS STAGE_TABLE, 'DATA_VAULT' AS HUB_SCHEMA,
       'H_' || obj AS HUB_NAME, 'H_' || obj AS HUB_ALIAS, NULL::VARCHAR AS H_COLUMN_NAME,
       NULL::VARCHAR AS BK_COLUMN_NAME, cols AS BK_SOURCE_COLUMN_LIST,
       NULL::VARCHAR AS SLICE_SRC_COLUMN_LIST
FROM ({_key_loads('true')}) k"""
HUB_LOADS_FROM_RELATIONSHIPS = f"""
WITH rows AS (
  SELECT l.stage_schema, l.stage_table, l.stage_column, r.range_label
  FROM ({_RELS}) r
  JOIN catalog_assets k ON k.parent_id = r.range_id AND k.asset_type = 'UmlAttribute'
                       AND k.identifying = true
  JOIN ({_LINEAGE}) l ON l.target_id = r.association_id),
part AS (
  SELECT stage_schema, stage_table, range_label, count(*) AS n,
         string_agg(stage_column, ',' ORDER BY stage_column) AS cols
  FROM rows GROUP BY 1, 2, 3)
SELECT DISTINCT rows.stage_schema AS STAGE_SCHEMA, rows.stage_table AS STAGE_TABLE,
       'DATA_VAULT' AS HUB_SCHEMA, 'H_' || upper(rows.range_label) AS HUB_NAME,
       CASE WHEN part.n > 1
            THEN 'H_' || upper(rows.range_label) || '_' || upper(rows.stage_table) || '_'
                 || upper(rows.stage_column)
            ELSE 'H_' || upper(rows.range_label) END AS HUB_ALIAS,
       NULL::VARCHAR AS H_COLUMN_NAME, NULL::VARCHAR AS BK_COLUMN_NAME,
       part.cols AS BK_SOURCE_COLUMN_LIST, NULL::VARCHAR AS SLICE_SRC_COLUMN_LIST
FROM rows JOIN part USING (stage_schema, stage_table, range_label)"""
HUB_LOADS = f"""
({HUB_LOADS_FROM_KEYS})
UNION
({HUB_LOADS_FROM_RELATIONSHIPS})"""
SATELLITE_LOADS = f"""
SELECT stage_schema AS STAGE_SCHEMA, stage_table AS STAGE_TABLE, 'DATA_VAULT' AS SAT_SCHEMA,
       'H_' || obj || '_S_' || obj AS SAT_NAME, 'H_' || obj AS REFERENCED_OBJECT_NAME,
       NULL::VARCHAR AS REFERENCED_HASH_COLUMN, cols AS DELTA_HASH_SRC_COLUMN_LIST
FROM ({_key_loads('false')}) k"""
LINK_LOADS = f"""
WITH rows AS (
  SELECT l.stage_schema, l.stage_table, l.stage_column, r.range_label, r.domain_label, r.name
  FROM ({_RELS}) r JOIN ({_LINEAGE}) l ON l.target_id = r.association_id
  WHERE r.domain_label IS NOT NULL),
part AS (SELECT stage_schema, stage_table, range_label, max(name) AS hi, min(name) AS lo
         FROM rows GROUP BY 1, 2, 3)
SELECT DISTINCT rows.stage_schema AS STAGE_SCHEMA, rows.stage_table AS STAGE_TABLE,
       'DATA_VAULT' AS LINK_SCHEMA,
       'L_' || upper(domain_label) || '_' || upper(rows.range_label) || '_'
         || replace(upper(name), ' ', '_') AS LINK_NAME,
       upper(domain_label) || '_' || upper(rows.range_label) || '_L' AS L_COLUMN_NAME,
       CASE WHEN part.hi <> part.lo
            THEN 'H_' || upper(rows.range_label) || '_' || upper(rows.stage_table) || '_'
                 || upper(rows.stage_column)
            ELSE 'H_' || upper(rows.range_label) END AS REFERENCED_HUB_NAME_1,
       'H_' || upper(domain_label) AS REFERENCED_HUB_NAME_2
FROM rows JOIN part USING (stage_schema, stage_table, range_label)"""
DANGLING_LINK_REFERENCES = f"""
WITH links AS ({LINK_LOADS}),
hubs AS ({HUB_LOADS}),
ends AS (SELECT STAGE_SCHEMA, STAGE_TABLE, LINK_NAME, REFERENCED_HUB_NAME_1 AS REFERENCED_HUB_NAME
         FROM links
         UNION ALL
         SELECT STAGE_SCHEMA, STAGE_TABLE, LINK_NAME, REFERENCED_HUB_NAME_2 FROM links)
SELECT DISTINCT * FROM ends e
WHERE NOT EXISTS (SELECT 1 FROM hubs h WHERE h.STAGE_SCHEMA = e.STAGE_SCHEMA
                  AND h.STAGE_TABLE = e.STAGE_TABLE AND h.HUB_ALIAS = e.REFERENCED_HUB_NAME)"""
OBJECTS_WITHOUT_BUSINESS_KEY = f"""
WITH objs AS (
  SELECT o.id, o.label FROM catalog_assets o
  JOIN catalog_assets c ON c.id = o.in_collection AND c.asset_type = 'Collection'
  WHERE o.asset_type = 'UmlClass' AND c.in_scheme = {_M})
SELECT objs.id AS object_id, objs.label AS object_label,
       (SELECT count(*) FROM catalog_assets a
        WHERE a.asset_type = 'UmlAttribute' AND a.parent_id = objs.id) AS attributes,
       (SELECT count(*) FROM ({_RELS}) r WHERE r.range_id = objs.id) AS range_of
FROM objs
WHERE NOT EXISTS (SELECT 1 FROM catalog_assets a WHERE a.asset_type = 'UmlAttribute'
                  AND a.parent_id = objs.id AND a.identifying = true)"""
HUB_NAME_COLLISIONS = f"""
WITH objs AS (
  SELECT o.id, o.label FROM catalog_assets o
  JOIN catalog_assets c ON c.id = o.in_collection AND c.asset_type = 'Collection'
  WHERE o.asset_type = 'UmlClass' AND c.in_scheme = {_M})
SELECT 'H_' || upper(label) AS HUB_NAME, count(*) AS objects,
       list_sort(list(DISTINCT label)) AS labels
FROM objs GROUP BY 1 HAVING count(*) > 1"""
UNMAPPED_BUSINESS_ATTRIBUTES = f"""
SELECT attribute_id, object_id, object_label, attribute_label, is_key
FROM ({_BUSINESS_ATTRS}) b
WHERE attribute_id NOT IN (SELECT target_id FROM ({_LINEAGE}) l)"""
UNMAPPED_STAGE_COLUMNS = f"""
SELECT a.id AS attribute_id, c.label AS stage_schema, t.label AS stage_table,
       a.label AS stage_column
FROM catalog_assets a
JOIN catalog_assets t ON t.id = a.parent_id AND t.asset_type = 'UmlClass'
JOIN catalog_assets c ON c.id = t.in_collection AND c.asset_type = 'Collection'
WHERE a.asset_type = 'UmlAttribute'
  AND c.in_scheme = {_SCHEME.format(label='Source Systems')}
  AND NOT EXISTS (SELECT 1 FROM transforms_from f JOIN transforms_to g USING (resource_id)
                  WHERE f.transforms_from = a.id)"""
LINEAGE_FANOUT = f"""
SELECT stage_schema, stage_table, stage_column, count(*) AS lineage_rows,
       count(DISTINCT target_id) AS targets
FROM ({_LINEAGE}) l GROUP BY 1, 2, 3"""
HUB_LOAD_SUMMARY = f"""
SELECT HUB_NAME, count(*) AS load_rows,
       count(DISTINCT STAGE_SCHEMA || chr(1) || STAGE_TABLE) AS stage_tables,
       sum(CASE WHEN HUB_ALIAS IS DISTINCT FROM HUB_NAME THEN 1 ELSE 0 END) AS aliased_rows
FROM ({HUB_LOADS}) h GROUP BY HUB_NAME"""
RELATIONSHIP_KEY_MULTIPLICITY = f"""
WITH t AS (SELECT DISTINCT STAGE_SCHEMA, STAGE_TABLE, HUB_NAME, BK_SOURCE_COLUMN_LIST
           FROM ({HUB_LOADS_FROM_RELATIONSHIPS}) r)
SELECT *, len(string_split(BK_SOURCE_COLUMN_LIST, ',')) AS entries,
       len(list_distinct(string_split(BK_SOURCE_COLUMN_LIST, ','))) AS distinct_entries
FROM t
WHERE len(string_split(BK_SOURCE_COLUMN_LIST, ','))
      > len(list_distinct(string_split(BK_SOURCE_COLUMN_LIST, ',')))"""
STAGE_TABLE_VAULT_COVERAGE = f"""
WITH k AS (SELECT STAGE_SCHEMA, STAGE_TABLE, 'h' AS kind FROM ({HUB_LOADS}) h
           UNION ALL SELECT STAGE_SCHEMA, STAGE_TABLE, 's' FROM ({SATELLITE_LOADS}) s
           UNION ALL SELECT STAGE_SCHEMA, STAGE_TABLE, 'l' FROM ({LINK_LOADS}) l)
SELECT STAGE_SCHEMA, STAGE_TABLE, count(*) FILTER (WHERE kind = 'h') AS hub_loads,
       count(*) FILTER (WHERE kind = 's') AS satellite_loads,
       count(*) FILTER (WHERE kind = 'l') AS link_loads
FROM k GROUP BY 1, 2"""
SYNC_VAULT_CONFIG = f"""
SELECT 'HUB_LOAD' AS table_name, STAGE_SCHEMA, STAGE_TABLE, HUB_SCHEMA, HUB_NAME, HUB_ALIAS,
       H_COLUMN_NAME, BK_COLUMN_NAME, BK_SOURCE_COLUMN_LIST, SLICE_SRC_COLUMN_LIST,
       NULL::VARCHAR AS SAT_SCHEMA, NULL::VARCHAR AS SAT_NAME,
       NULL::VARCHAR AS REFERENCED_OBJECT_NAME, NULL::VARCHAR AS REFERENCED_HASH_COLUMN,
       NULL::VARCHAR AS DELTA_HASH_SRC_COLUMN_LIST, NULL::VARCHAR AS LINK_SCHEMA,
       NULL::VARCHAR AS LINK_NAME, NULL::VARCHAR AS L_COLUMN_NAME,
       NULL::VARCHAR AS REFERENCED_HUB_NAME_1, NULL::VARCHAR AS REFERENCED_HUB_NAME_2
FROM ({HUB_LOADS}) h
UNION ALL
SELECT 'SATELLITE_LOAD', STAGE_SCHEMA, STAGE_TABLE, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       SAT_SCHEMA, SAT_NAME, REFERENCED_OBJECT_NAME, REFERENCED_HASH_COLUMN,
       DELTA_HASH_SRC_COLUMN_LIST, NULL, NULL, NULL, NULL, NULL
FROM ({SATELLITE_LOADS}) s
UNION ALL
SELECT 'LINK_LOAD', STAGE_SCHEMA, STAGE_TABLE, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, LINK_SCHEMA, LINK_NAME, L_COLUMN_NAME,
       REFERENCED_HUB_NAME_1, REFERENCED_HUB_NAME_2
FROM ({LINK_LOADS}) l"""
SCAN_CATALOG_GRAPH = """
SELECT 'scheme' AS view, count(*) AS rows FROM catalog_schemes
UNION ALL SELECT 'collection', count(*) FROM catalog_assets WHERE asset_type = 'Collection'
UNION ALL SELECT 'classifier', count(*) FROM catalog_assets WHERE asset_type = 'UmlClass'
UNION ALL SELECT 'attribute', count(*) FROM catalog_assets WHERE asset_type = 'UmlAttribute'
UNION ALL SELECT 'association', count(*) FROM catalog_associations
UNION ALL SELECT 'transformsto', count(*) FROM transforms_to
UNION ALL SELECT 'transformsfrom', count(*) FROM transforms_from"""
LINEAGE_CLOSURE = """
WITH RECURSIVE e AS (
  SELECT DISTINCT f.transforms_from AS src, t.transforms_to AS dst
  FROM transforms_from f JOIN transforms_to t USING (resource_id)),
r(from_id, to_id, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT r.from_id, e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.to_id WHERE r.hops < 64)
SELECT from_id, to_id, min(hops) AS hops FROM r GROUP BY 1, 2"""
BUSINESS_OBJECT_COMPONENTS = f"""
WITH RECURSIVE rels AS ({_RELS}),
objs AS (
  SELECT o.id FROM catalog_assets o
  JOIN catalog_assets c ON c.id = o.in_collection AND c.asset_type = 'Collection'
  WHERE o.asset_type = 'UmlClass' AND c.in_scheme = {_M}),
nodes AS (SELECT id FROM objs UNION SELECT range_id FROM rels
          UNION SELECT domain_id FROM rels WHERE domain_label IS NOT NULL),
edges AS (SELECT domain_id AS a, range_id AS b FROM rels WHERE domain_label IS NOT NULL
          UNION SELECT range_id, domain_id FROM rels WHERE domain_label IS NOT NULL),
reach(node, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT reach.node, edges.b FROM reach JOIN edges ON edges.a = reach.other),
comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node)
SELECT node AS object_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp"""

# Fact and semantic model ----------------------------------------------------------------

DAILY_NATION_REVENUE = """
SELECT CAST(o.o_orderdate AS DATE) AS orderdate, n.n_name AS nation,
       sum(CAST(round(o.o_totalprice, 2) AS DECIMAL(18, 2))) AS revenue
FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
GROUP BY 1, 2"""
YEARLY_REVENUE_PER_NATION = """
SELECT CAST(year(orderdate) AS INTEGER) AS year, nation, sum(revenue) AS revenue
FROM fact_nation_orders GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""
SEMANTIC_VIEW = "SELECT orderdate, nation, revenue FROM fact_nation_orders"
SEMANTIC_AGGREGATE = """
SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, nation, sum(revenue) AS revenue
FROM fact_nation_orders
WHERE orderdate BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
GROUP BY 1, 2"""
SEMANTIC_SYNONYMS = """
SELECT CAST(year(orderdate) AS INTEGER) AS year, nation, sum(revenue) AS sales,
       sum(revenue) AS income
FROM fact_nation_orders GROUP BY 1, 2"""
CHART_SERIES = f"""
SELECT CAST(year AS VARCHAR) AS x, 'sales' AS series, CAST(sales AS DOUBLE) AS value
FROM ({SEMANTIC_SYNONYMS}) s
UNION ALL
SELECT CAST(year AS VARCHAR), 'income', CAST(income AS DOUBLE) FROM ({SEMANTIC_SYNONYMS}) s"""
TOP_NATIONS_BY_REVENUE = f"""
SELECT year, rank, nation, revenue FROM (
  SELECT year, nation, revenue,
         row_number() OVER (PARTITION BY year ORDER BY revenue DESC, nation) AS rank
  FROM ({YEARLY_REVENUE_PER_NATION}) y
  WHERE nation IS NOT NULL AND revenue IS NOT NULL) t
WHERE rank <= 5"""
REVENUE_YEAR_OVER_YEAR = f"""
WITH y AS ({YEARLY_REVENUE_PER_NATION})
SELECT c.year, c.nation, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0
            THEN CAST(c.revenue - p.revenue AS DOUBLE) / abs(CAST(p.revenue AS DOUBLE)) END
         AS growth
FROM y c LEFT JOIN y p ON p.nation = c.nation AND p.year = c.year - 1
WHERE c.nation IS NOT NULL"""
REVENUE_SHARE_PER_NATION_YEAR = f"""
WITH y AS ({YEARLY_REVENUE_PER_NATION}),
t AS (SELECT year, sum(revenue) AS year_total FROM y GROUP BY year)
SELECT y.year, y.nation, y.revenue, t.year_total,
       CASE WHEN t.year_total <> 0 THEN CAST(y.revenue AS DOUBLE) / CAST(t.year_total AS DOUBLE)
       END AS share
FROM y JOIN t USING (year)"""
REVENUE_ROLLUP = """
SELECT CASE grouping(year(orderdate), nation) WHEN 0 THEN 'nation' WHEN 1 THEN 'year'
            ELSE 'total' END AS level,
       CAST(year(orderdate) AS INTEGER) AS year, nation, sum(revenue) AS revenue
FROM fact_nation_orders GROUP BY ROLLUP (year(orderdate), nation)"""
DEDUPE_FACT_LOADS = """
SELECT order_key, orderdate, nation, revenue, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_key
      ORDER BY loaded_at DESC, revenue DESC NULLS LAST, nation DESC NULLS LAST,
               orderdate DESC NULLS LAST) AS rn
  FROM fact_nation_orders) t
WHERE rn = 1"""
PROFILE_DIMENSIONS = """
WITH v AS (SELECT 'orderdate' AS dimension, strftime(orderdate, '%Y-%m-%d') AS value
           FROM fact_nation_orders
           UNION ALL SELECT 'nation', nation FROM fact_nation_orders),
c AS (SELECT dimension, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, sum(n) AS rows, count(*) AS distinct_values, max(n) <= 1 AS is_unique,
       list_sort(list(value))[1:4] AS sample_values
FROM c GROUP BY dimension"""

# Chat log ------------------------------------------------------------------------------

_MESSAGES = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conv_id, turn) AS copy
               FROM chat_messages) m WHERE copy = 1"""
_ITEMS_RAW = f"""
SELECT m.conv_id, m.turn, m.role, m.sent_at, g.i AS item_pos, m.content[g.i] AS it
FROM ({_MESSAGES}) m, LATERAL (SELECT unnest(range(1, len(m.content) + 1)) AS i) g
WHERE m.content IS NOT NULL"""
_ITEMS = f"""
WITH raw AS ({_ITEMS_RAW})
SELECT conv_id, turn, role, sent_at, item_pos, 'text' AS kind, CAST(NULL AS INTEGER) AS sub_pos,
       it.text AS value FROM raw WHERE it.type = 'text'
UNION ALL
SELECT conv_id, turn, role, sent_at, item_pos, 'sql', NULL, it.statement FROM raw
WHERE it.type = 'sql'
UNION ALL
SELECT conv_id, turn, role, sent_at, item_pos, 'suggestion', s.j, it.suggestions[s.j]
FROM raw, LATERAL (SELECT unnest(range(1, len(it.suggestions) + 1)) AS j) s
WHERE it.type = 'suggestions' AND len(it.suggestions) > 0
UNION ALL
SELECT conv_id, turn, role, sent_at, item_pos, 'suggestion', NULL, NULL FROM raw
WHERE it.type = 'suggestions' AND coalesce(len(it.suggestions), 0) = 0"""
MESSAGE_ITEMS = f"""
SELECT conv_id, turn, role, item_pos, kind, sub_pos, value FROM ({_ITEMS}) i"""
CONVERSATION_ITEM_COUNTS = f"""
WITH m AS ({_MESSAGES}),
i AS ({_ITEMS}),
per AS (SELECT conv_id, count(*) FILTER (WHERE kind = 'sql') AS sql_items,
               count(*) FILTER (WHERE kind = 'suggestion' AND value IS NOT NULL) AS suggestion_items,
               count(*) FILTER (WHERE kind = 'text') AS text_items
        FROM i GROUP BY conv_id)
SELECT m.conv_id, count(*) AS turns, count(*) FILTER (WHERE m.role = 'user') AS user_turns,
       coalesce(max(per.sql_items), 0) AS sql_items,
       coalesce(max(per.suggestion_items), 0) AS suggestion_items,
       coalesce(max(per.text_items), 0) AS text_items,
       min(m.sent_at) AS first_sent_at, max(m.sent_at) AS last_sent_at
FROM m LEFT JOIN per USING (conv_id) GROUP BY m.conv_id"""
QUESTION_FREQUENCY = f"""
WITH q AS (SELECT conv_id, sent_at,
                  lower(trim(regexp_replace(value, '\\s+', ' ', 'g'))) AS question
           FROM ({_ITEMS}) i
           WHERE role = 'user' AND kind = 'text' AND value IS NOT NULL)
SELECT question, count(*) AS asked, count(DISTINCT conv_id) AS conversations,
       min(sent_at) AS first_asked
FROM q WHERE question <> '' GROUP BY question"""
SUGGESTION_FREQUENCY = f"""
SELECT lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS suggestion, count(*) AS offered,
       count(DISTINCT conv_id) AS conversations
FROM ({_ITEMS}) i WHERE kind = 'suggestion' AND value IS NOT NULL GROUP BY 1"""
_VERIFIED = f"""
SELECT 'yearly revenue per nation' AS verified_name,
       'yearly revenue per nation' AS verified_question,
       '{YEARLY_REVENUE_SQL.replace("'", "''")}' AS verified_sql"""
MATCH_VERIFIED_QUERIES = f"""
SELECT i.conv_id, i.turn, i.item_pos, i.value AS question, v.verified_name, v.verified_sql
FROM ({_ITEMS}) i
LEFT JOIN ({_VERIFIED}) v
  ON lower(regexp_replace(i.value, '^\\s+|\\s+$', '', 'g')) = lower(v.verified_question)
WHERE i.role = 'user' AND i.kind = 'text'"""
ANSWER_VERIFIED_QUESTIONS = f"""
SELECT m.conv_id, m.turn, m.item_pos, y.year, y.nation, y.revenue
FROM ({MATCH_VERIFIED_QUERIES}) m, ({YEARLY_REVENUE_PER_NATION}) y
WHERE m.verified_name IS NOT NULL"""

def _outcomes_of_inc(ctes: str) -> str:
    """Outcome per incoming asset, ``inc`` and the stored catalog defined by ``ctes``."""
    return f"""
WITH {ctes},
j AS (SELECT i.path, i.asset_type, i.label, e.path AS epath,
             {' + '.join(_differs(f) for f in _OUTCOME_FIELDS)} AS changed
      FROM inc i LEFT JOIN catalog_assets e ON e.path = i.path)
SELECT path, asset_type,
       CASE WHEN label IS NULL THEN 'rejected' WHEN epath IS NULL THEN 'created'
            WHEN changed = 0 THEN 'unchanged' ELSE 'updated' END AS outcome
FROM j"""


def _on_catalog(sql: str, catalog: str) -> str:
    """``sql`` reading the catalog ``catalog`` (a CTE name) instead of the stored one."""
    return sql.replace("catalog_assets", catalog)


REFRESH_METADATA = f"""
WITH cat1 AS ({SYNC_SOURCE_SYSTEMS}),
cat2 AS ({_on_catalog(SYNC_BUSINESS_RULES, "cat1")}),
o1 AS ({_outcomes_of_inc(_PUBLISH_CTES + ", inc AS (" + _INCOMING_ALL + ")")}),
o2 AS ({_on_catalog(_outcomes_of_inc(_RULE_CTES), "cat1")}),
cfg AS ({_on_catalog(SYNC_VAULT_CONFIG, "cat2")})
SELECT 'source_systems' AS step, outcome, count(*) AS items FROM o1 GROUP BY outcome
UNION ALL
SELECT 'business_rules', outcome, count(*) FROM o2 GROUP BY outcome
UNION ALL
SELECT 'vault_config', table_name, count(*) FROM cfg GROUP BY table_name"""

STREAM_DAILY_NATION_REVENUE = """
SELECT orderdate, nation, sum(revenue) AS revenue FROM fact_nation_orders GROUP BY 1, 2"""

# Warehouse columns over time -------------------------------------------------------

COLUMN_TYPE_PERIODS = """
WITH numbered AS (
  SELECT attribute_id, upper(data_type) AS data_type, published_at,
         row_number() OVER (PARTITION BY attribute_id ORDER BY published_at)
         - row_number() OVER (PARTITION BY attribute_id, upper(data_type) ORDER BY published_at) AS island
  FROM (SELECT DISTINCT attribute_id, data_type, published_at FROM published_columns)),
islands AS (SELECT attribute_id, data_type, min(published_at) AS valid_from
            FROM numbered GROUP BY attribute_id, data_type, island)
SELECT i.*, (SELECT min(j.valid_from) FROM islands j WHERE j.attribute_id = i.attribute_id
             AND j.valid_from > i.valid_from) AS valid_to
FROM islands i"""
OUTDATED_CONFIG_EXPORTS = f"""
WITH cols AS (
  SELECT a.id, c.label AS stage_schema
  FROM catalog_assets a
  JOIN catalog_assets t ON t.id = a.parent_id AND t.asset_type = 'UmlClass'
  JOIN catalog_assets c ON c.id = t.in_collection AND c.asset_type = 'Collection'
  WHERE a.asset_type = 'UmlAttribute' AND c.in_scheme = {_SCHEME.format(label='Source Systems')}),
states AS (
  SELECT e.batch_id, p.attribute_id, upper(arg_max(p.data_type, p.published_at)) AS present,
         upper(arg_max(p.data_type, p.published_at) FILTER (p.published_at <= e.exported_at)) AS past
  FROM config_exports e JOIN cols ON cols.stage_schema = e.stage_schema
  JOIN published_columns p ON p.attribute_id = cols.id
  GROUP BY e.batch_id, p.attribute_id),
counts AS (SELECT batch_id, count(past) AS known, count(*) FILTER (past <> present) AS changed,
                  count(*) FILTER (past IS NULL) AS new FROM states GROUP BY batch_id)
SELECT e.batch_id, e.target_table, e.stage_schema, e.exported_at, coalesce(known, 0) AS known_columns,
       coalesce(changed, 0) AS changed_columns, coalesce(new, 0) AS new_columns,
       coalesce(changed + new, 0) > 0 AS outdated
FROM config_exports e LEFT JOIN counts USING (batch_id)"""
CARRY_RENAMED_COLUMNS = f"""
WITH tables AS (
  SELECT DISTINCT table_schema, table_name, 'schemes/' || {_SCHEME.format(label='Source Systems')}
         || '/collections/' || {_esc('table_schema')} || '/classifiers/' || {_esc('table_name')} AS path
  FROM info_columns),
present AS (
  SELECT c.table_schema, c.table_name, c.column_name, c.ordinal_position,
         t.path || '/attributes/' || {_esc('c.column_name')} AS path,
         coalesce((SELECT min(id) FROM catalog_assets k WHERE k.path = t.path), sha256(t.path)) AS parent
  FROM (SELECT DISTINCT table_schema, table_name, column_name, ordinal_position FROM info_columns) c
  JOIN tables t USING (table_schema, table_name)),
stage AS (
  SELECT a.id, a.path AS old, p.path AS new, p.column_name, p.parent, p.ordinal_position
  FROM catalog_assets a LEFT JOIN column_tags g ON g.attribute_id = a.id
  LEFT JOIN present p USING (table_schema, table_name, column_name)
  WHERE a.asset_type = 'UmlAttribute' AND a.model_id = {_SCHEME.format(label='Source Systems')}),
judged AS (
  SELECT s.*, CASE
    WHEN new <> old AND new NOT IN (SELECT path FROM catalog_assets)
         AND count(*) OVER (PARTITION BY new) = 1 THEN 'renamed'
    WHEN new <> old THEN 'conflict'
    WHEN new IS NULL AND old NOT IN (SELECT path FROM present) THEN 'dropped'
    ELSE 'kept' END AS result
  FROM stage s)
SELECT a.id, a.asset_type, CASE WHEN result = 'renamed' THEN new ELSE a.path END AS path,
       CASE WHEN result = 'renamed' THEN column_name ELSE a.label END AS label, a.description, a.status,
       a.in_scheme, a.in_collection, CASE WHEN result = 'renamed' THEN parent ELSE a.parent_id END AS parent_id,
       a.model_id, a.identifying,
       CASE WHEN result = 'renamed' THEN ordinal_position ELSE a.sort_order END AS sort_order,
       a.public_state, a.tenant_id, coalesce(result, 'kept') AS outcome
FROM catalog_assets a LEFT JOIN judged j ON j.id = a.id"""

LOAD_DATA_VAULT = """
WITH loads AS (
  SELECT order_key, loaded_at, revenue, orderdate FROM fact_nation_orders
  QUALIFY row_number() OVER (PARTITION BY order_key, loaded_at
                             ORDER BY revenue DESC NULLS LAST, orderdate DESC NULLS LAST) = 1),
history AS (
  SELECT *, row_number() OVER w AS n, lag(revenue) OVER w AS old_revenue, lag(orderdate) OVER w AS old_date
  FROM loads WINDOW w AS (PARTITION BY order_key ORDER BY loaded_at))
SELECT 'H_ORDER' AS table_name, order_key, NULL AS nation, CAST(NULL AS DATE) AS orderdate,
       NULL AS revenue, min(loaded_at) AS load_date FROM fact_nation_orders GROUP BY order_key
UNION ALL
SELECT 'H_NATION', NULL, nation, NULL, NULL, min(loaded_at) FROM fact_nation_orders
WHERE nation IS NOT NULL GROUP BY nation
UNION ALL
SELECT 'L_ORDER_NATION_SOLD_IN', order_key, nation, NULL, NULL, min(loaded_at) FROM fact_nation_orders
WHERE nation IS NOT NULL GROUP BY order_key, nation
UNION ALL
SELECT 'H_ORDER_S_ORDER', order_key, NULL, orderdate, revenue, loaded_at FROM history
WHERE n = 1 OR revenue IS DISTINCT FROM old_revenue OR orderdate IS DISTINCT FROM old_date"""

REVENUE_RESTATEMENTS = """
WITH loads AS (
  SELECT order_key, loaded_at, revenue, nation, orderdate FROM fact_nation_orders
  QUALIFY row_number() OVER (PARTITION BY order_key, loaded_at ORDER BY revenue DESC NULLS LAST,
                             nation DESC NULLS LAST, orderdate DESC NULLS LAST) = 1),
months AS (SELECT DISTINCT CAST(date_trunc('month', orderdate) AS DATE) AS month FROM fact_nation_orders),
reported AS (
  SELECT m.month, l.order_key, l.nation, l.revenue FROM months m
  JOIN loads l ON l.loaded_at < m.month + INTERVAL 1 MONTH AND l.orderdate >= m.month
       AND l.orderdate < m.month + INTERVAL 1 MONTH
  WHERE NOT EXISTS (SELECT 1 FROM loads k WHERE k.order_key = l.order_key AND k.loaded_at > l.loaded_at
                    AND k.loaded_at < m.month + INTERVAL 1 MONTH)),
latest AS (
  SELECT CAST(date_trunc('month', orderdate) AS DATE) AS month, order_key, nation, revenue,
         (SELECT min(loaded_at) FROM loads k WHERE k.order_key = l.order_key)
         >= date_trunc('month', orderdate) + INTERVAL 1 MONTH AS late
  FROM loads l QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY loaded_at DESC) = 1)
SELECT month, nation, sum(reported) AS reported_revenue, sum(present) AS current_revenue,
       count(*) FILTER (late) AS late_orders
FROM (SELECT month, nation, revenue AS reported, NULL AS present, false AS late FROM reported
      UNION ALL SELECT month, nation, NULL, revenue, late FROM latest WHERE month IS NOT NULL)
GROUP BY month, nation"""
DRILL_ACROSS_FACTS = """
WITH placed AS (
  SELECT o_orderkey, r_name AS region, year(o_orderdate) AS year, o_totalprice
  FROM orders LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey),
measures AS (
  SELECT region, year, 1 AS one_order, 0 AS one_item, CAST(o_totalprice AS DECIMAL(18,2)) AS revenue,
         NULL AS quantity FROM placed
  UNION ALL
  SELECT region, year, 0, 1, NULL, CAST(l_quantity AS DECIMAL(18,2))
  FROM lineitem LEFT JOIN placed ON o_orderkey = l_orderkey)
SELECT region, year, sum(one_order) AS orders, sum(one_item) AS items, sum(revenue) AS revenue,
       sum(quantity) AS quantity FROM measures GROUP BY region, year"""

REFERENCE_SQL: dict[str, str] = {
    "revenue_restatements": REVENUE_RESTATEMENTS,
    "drill_across_facts": DRILL_ACROSS_FACTS,
    "load_data_vault": LOAD_DATA_VAULT,
    "column_type_periods": COLUMN_TYPE_PERIODS,
    "outdated_config_exports": OUTDATED_CONFIG_EXPORTS,
    "scan_info_tables": SCAN_INFO_TABLES,
    "scan_info_columns": SCAN_INFO_COLUMNS,
    "stage_schemas": STAGE_SCHEMAS,
    "stage_tables": STAGE_TABLES,
    "stage_columns": STAGE_COLUMNS,
    "rule_schemas": RULE_SCHEMAS,
    "access_layer_rules": ACCESS_LAYER_RULES,
    "rule_columns": RULE_COLUMNS,
    "view_name_mismatches": VIEW_NAME_MISMATCHES,
    "load_config_conflicts": LOAD_CONFIG_CONFLICTS,
    "rules_without_tables": RULES_WITHOUT_TABLES,
    "schema_inventory": SCHEMA_INVENTORY,
    "collection_assets": COLLECTION_ASSETS,
    "classifier_assets": CLASSIFIER_ASSETS,
    "attribute_assets": ATTRIBUTE_ASSETS,
    "upsert_assets": UPSERT_ASSETS,
    "upsert_outcomes": UPSERT_OUTCOMES,
    "sync_source_systems": SYNC_SOURCE_SYSTEMS,
    "republish_source_systems": REPUBLISH_SOURCE_SYSTEMS,
    "sync_business_rules": SYNC_BUSINESS_RULES,
    "refresh_metadata": REFRESH_METADATA,
    "orphan_assets": ORPHAN_ASSETS,
    "duplicate_asset_labels": DUPLICATE_ASSET_LABELS,
    "stage_catalog_drift": STAGE_CATALOG_DRIFT,
    "scan_catalog_graph": SCAN_CATALOG_GRAPH,
    "column_lineage": COLUMN_LINEAGE,
    "business_attributes": BUSINESS_ATTRIBUTES,
    "model_relationships": MODEL_RELATIONSHIPS,
    "hub_loads_from_keys": HUB_LOADS_FROM_KEYS,
    "hub_loads_from_relationships": HUB_LOADS_FROM_RELATIONSHIPS,
    "hub_loads": HUB_LOADS,
    "overwrite_config_table": HUB_LOADS,
    "sync_vault_config": SYNC_VAULT_CONFIG,
    "satellite_loads": SATELLITE_LOADS,
    "link_loads": LINK_LOADS,
    "dangling_link_references": DANGLING_LINK_REFERENCES,
    "objects_without_business_key": OBJECTS_WITHOUT_BUSINESS_KEY,
    "unmapped_business_attributes": UNMAPPED_BUSINESS_ATTRIBUTES,
    "hub_name_collisions": HUB_NAME_COLLISIONS,
    "unmapped_stage_columns": UNMAPPED_STAGE_COLUMNS,
    "lineage_fanout": LINEAGE_FANOUT,
    "hub_load_summary": HUB_LOAD_SUMMARY,
    "relationship_key_multiplicity": RELATIONSHIP_KEY_MULTIPLICITY,
    "stage_table_vault_coverage": STAGE_TABLE_VAULT_COVERAGE,
    "business_lineage_report": BUSINESS_LINEAGE_REPORT,
    "lineage_closure": LINEAGE_CLOSURE,
    "business_object_components": BUSINESS_OBJECT_COMPONENTS,
    "daily_nation_revenue": DAILY_NATION_REVENUE,
    "yearly_revenue_per_nation": YEARLY_REVENUE_PER_NATION,
    "semantic_view": SEMANTIC_VIEW,
    "semantic_aggregate": SEMANTIC_AGGREGATE,
    "semantic_synonyms": SEMANTIC_SYNONYMS,
    "chart_series": CHART_SERIES,
    "top_nations_by_revenue": TOP_NATIONS_BY_REVENUE,
    "revenue_year_over_year": REVENUE_YEAR_OVER_YEAR,
    "revenue_share_per_nation_year": REVENUE_SHARE_PER_NATION_YEAR,
    "revenue_rollup": REVENUE_ROLLUP,
    "dedupe_fact_loads": DEDUPE_FACT_LOADS,
    "profile_dimensions": PROFILE_DIMENSIONS,
    "message_items": MESSAGE_ITEMS,
    "conversation_item_counts": CONVERSATION_ITEM_COUNTS,
    "question_frequency": QUESTION_FREQUENCY,
    "suggestion_frequency": SUGGESTION_FREQUENCY,
    "match_verified_queries": MATCH_VERIFIED_QUERIES,
    "answer_verified_questions": ANSWER_VERIFIED_QUESTIONS,
    "stream_daily_nation_revenue": STREAM_DAILY_NATION_REVENUE,
    "stream_fact_upsert": DEDUPE_FACT_LOADS,
    "stream_message_items": MESSAGE_ITEMS,
    "stream_stage_column_publish": UPSERT_ASSETS,
}
