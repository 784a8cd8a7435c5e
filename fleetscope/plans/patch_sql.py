"""Reference SQL (DuckDB dialect) for the patch-compliance jobs.

Each statement restates a job's result independently of the Spark plan, in
the shape of the original site queries: ``SUM(DISTINCT flag)`` for the
state mask, outer joins with ``IS NULL`` for the back-fill.  The fleet
tables are views under their own names; times are returned as UTC
timestamps without a zone.
"""

# Chosen update groups per snapshot profile.
SELECTED_GROUPS_SQL = """
WITH grp AS (
  SELECT ci_id, title, date_created,
         (lower(title) LIKE '%office%' OR lower(title) LIKE '%pilot%' OR lower(title) LIKE '%tmp%') AS excluded
  FROM update_catalog WHERE ci_type = 9
), latest AS (
  SELECT f.filter, g.ci_id, g.title, g.date_created,
         row_number() OVER (PARTITION BY f.filter ORDER BY g.date_created DESC, g.ci_id DESC) AS rn
  FROM grp g JOIN (VALUES
      ('Servers.Patching.Required.Last', '%serv%req%month%sec%'),
      ('Servers.Patching.Excluded.Last', '%serv%req%month%'),
      ('Servers.Patching.Available.Last', '%serv%req%month%'),
      ('Workstations.Patching.Required.Last', '%workst%req%month%')) f(filter, pattern)
    ON g.title ILIKE f.pattern AND NOT g.excluded
)
SELECT filter, ci_id, title, timezone('UTC', date_created) AS date_created FROM latest WHERE rn = 1
UNION ALL
SELECT 'Servers.Patching.Required.Overall', ci_id, title, timezone('UTC', date_created) FROM grp
WHERE (title ILIKE '%serv%req%month%' AND NOT excluded) OR title ILIKE '%baseline'
"""

_PROFILES_CTE = """
prof(filter, collection_id, server) AS (VALUES
  ('Servers.Patching.Required.Last', 'KXA00020', true),
  ('Servers.Patching.Required.Overall', 'KXA00024', true),
  ('Servers.Patching.Excluded.Last', 'KXA00021', true),
  ('Servers.Patching.Available.Last', 'KXA00022', true),
  ('Workstations.Patching.Required.Last', 'KXA00023', false)),
sel AS (""" + SELECTED_GROUPS_SQL + """),
rel AS (SELECT group_id, r.to_ci_id AS ci_id, r.relation_type
        FROM (SELECT ci_id AS group_id, unnest(relations) AS r FROM update_catalog WHERE ci_type = 9)),
gu AS (SELECT DISTINCT s.filter, rel.ci_id FROM sel s JOIN rel ON rel.group_id = s.ci_id
       WHERE rel.relation_type = 1),
mem AS (SELECT DISTINCT p.filter, m.resource_id FROM collection_members m
        JOIN prof p ON p.collection_id = m.collection_id),
req AS (SELECT DISTINCT g.filter, us.resource_id, d.netbios_name AS name, us.ci_id, sn.state_name
        FROM update_states us
        JOIN gu g ON g.ci_id = us.ci_id
        JOIN state_names sn ON sn.topic_type = us.state_type AND sn.state_id = us.state_id
        JOIN mem ON mem.filter = g.filter AND mem.resource_id = us.resource_id
        JOIN devices d ON d.resource_id = us.resource_id
        WHERE us.status = 2 AND d.computer_system IS NOT NULL),
elig AS (SELECT m.filter, m.resource_id, d.netbios_name || '.' || d.computer_system.domain AS name,
                d.vm_host AS host
         FROM mem m JOIN devices d ON d.resource_id = m.resource_id
         WHERE d.computer_system IS NOT NULL AND d.operating_system IS NOT NULL),
dps AS (SELECT e.filter, e.resource_id, e.name, r.ci_id, coalesce(r.state_name, 'Up To Date') AS state_name,
               e.host
        FROM elig e LEFT JOIN req r ON r.filter = e.filter AND r.resource_id = e.resource_id),
flags(lname, flag) AS (VALUES
  ('compliant', 1), ('update is installed', 1), ('detection state unknown', 2),
  ('downloaded update', 4), ('installing update', 8), ('pending system restart', 16),
  ('update is required', 64), ('waiting for another installation to complete', 128),
  ('successfully installed update', 256), ('failed to download update', 512),
  ('failed to install update', 1024), ('general failure', 2048),
  ('waiting for maintenance window before installing', 4096)),
comp AS (SELECT d.filter, d.resource_id, CAST(SUM(DISTINCT f.flag) AS BIGINT) AS mask
         FROM dps d LEFT JOIN flags f ON f.lname = lower(d.state_name)
         GROUP BY d.filter, d.resource_id),
verdict AS (SELECT filter, resource_id, mask,
                   CASE WHEN mask = 1 THEN 'Compliant'
                        WHEN (mask & 3584) <> 0 THEN 'Failed'
                        WHEN (mask & 2) <> 0 THEN 'State Unknown'
                        WHEN mask IS NULL THEN 'Compliant'
                        ELSE 'In Progress' END AS compliance
            FROM comp),
back AS (SELECT m.filter, m.resource_id, d.name || '.' || d.full_domain AS name,
                'Unknown' AS state_name, 'Unknown' AS compliance, d.vm_host AS host
         FROM mem m LEFT JOIN devices d ON d.resource_id = m.resource_id
         LEFT JOIN elig e ON e.filter = m.filter AND e.resource_id = m.resource_id
         WHERE e.resource_id IS NULL),
snap AS (
  SELECT s.name, s.resource_id, s.state_name, s.compliance, s.filter,
         TIMESTAMP '2024-01-30 12:20:00' AS snapshot_minute,
         CASE WHEN p.server THEN TIMESTAMP '2024-01-30 12:20:00' END AS snapshot_time,
         CASE WHEN p.server THEN s.host END AS host
  FROM (SELECT DISTINCT d.name, d.resource_id, d.state_name, v.compliance, d.filter, d.host
        FROM dps d JOIN verdict v ON v.filter = d.filter AND v.resource_id = d.resource_id
        UNION ALL
        SELECT name, resource_id, state_name, compliance, filter, host FROM back) s
  JOIN prof p ON p.filter = s.filter)
"""

SNAPSHOT_SQL = "WITH " + _PROFILES_CTE + " SELECT * FROM snap"

NIGHTLY_PATCH_CHANGES_SQL = f"""
WITH tonight AS (SELECT DISTINCT filter, resource_id, compliance AS now FROM ({SNAPSHOT_SQL})),
runs AS (SELECT filter, max(snapshot_minute) AS previous_minute FROM snapshot_history
         WHERE snapshot_minute < TIMESTAMPTZ '2024-01-30 12:20:00+00' AND filter IN (SELECT filter FROM tonight) GROUP BY 1),
last AS (SELECT DISTINCT h.filter, resource_id, compliance AS before FROM snapshot_history h JOIN runs r
         ON r.filter = h.filter AND snapshot_minute = previous_minute)
SELECT filter, before, now, any_value(previous_minute) AS previous_minute, count(DISTINCT resource_id) AS devices
FROM last FULL JOIN tonight USING (filter, resource_id) LEFT JOIN runs USING (filter) GROUP BY 1, 2, 3
"""

ENCODED_STATE_FLAGS_SQL = """
WITH flags(lname, flag) AS (VALUES
  ('compliant', 1), ('update is installed', 1), ('detection state unknown', 2),
  ('downloaded update', 4), ('installing update', 8), ('pending system restart', 16),
  ('update is required', 64), ('waiting for another installation to complete', 128),
  ('successfully installed update', 256), ('failed to download update', 512),
  ('failed to install update', 1024), ('general failure', 2048),
  ('waiting for maintenance window before installing', 4096))
SELECT s.topic_type, s.state_id, s.state_name, CAST(f.flag AS BIGINT) AS flag
FROM (SELECT DISTINCT topic_type, state_id, state_name FROM state_names) s
LEFT JOIN flags f ON f.lname = lower(s.state_name)
"""

REQUIRED_STATES_SQL = ("WITH " + _PROFILES_CTE +
                       " SELECT resource_id, name, ci_id, state_name FROM req"
                       " WHERE filter = 'Servers.Patching.Required.Last'")

DEVICE_PATCH_STATES_SQL = ("WITH " + _PROFILES_CTE +
                           " SELECT resource_id, name, ci_id, state_name, host FROM dps"
                           " WHERE filter = 'Servers.Patching.Required.Last'")

DEVICE_COMPLIANCE_SQL = ("WITH " + _PROFILES_CTE +
                         " SELECT resource_id, mask, compliance FROM verdict"
                         " WHERE filter = 'Servers.Patching.Required.Last'")

BACKFILL_UNKNOWN_SQL = ("WITH " + _PROFILES_CTE +
                        " SELECT resource_id, name, state_name, compliance, host FROM back"
                        " WHERE filter = 'Servers.Patching.Required.Last'")

COMPLIANCE_COUNTS_SQL = ("WITH " + _PROFILES_CTE +
                         " SELECT filter, compliance, CAST(count(name) AS BIGINT) AS rows,"
                         " CAST(count(DISTINCT resource_id) AS BIGINT) AS devices"
                         " FROM snap GROUP BY filter, compliance")

LATEST_SECURITY_COMPLIANCE_SQL = ("WITH " + _PROFILES_CTE +
                                  " SELECT compliance, CAST(count(name) AS BIGINT) AS rows,"
                                  " CAST(count(DISTINCT resource_id) AS BIGINT) AS devices"
                                  " FROM snap WHERE filter = 'Servers.Patching.Required.Last'"
                                  " GROUP BY compliance")

SNAPSHOT_AFTER_SLICE_REWRITE_SQL = ("WITH " + _PROFILES_CTE +
                                    " SELECT * FROM snap WHERE filter <> 'Servers.Patching.Excluded.Last'")

_CFG_CTE = """
cfg AS (SELECT collection_id, config.collection_type AS collection_type, config.label AS label,
               coalesce(lower(config.updates_last) = 'true', false) AS updates_last,
               coalesce(lower(config.updates_overall) = 'true', false) AS updates_overall,
               coalesce(lower(config.scep) = 'true', false) AS scep
        FROM device_collections WHERE config IS NOT NULL)"""

_CONFIG_CTE = _CFG_CTE + """,
coll_comp AS (
  SELECT c.collection_id, c.label, s.compliance, CAST(count(s.name) AS BIGINT) AS rows,
         CAST(count(DISTINCT s.resource_id) AS BIGINT) AS devices
  FROM cfg c
  JOIN (SELECT DISTINCT collection_id, resource_id FROM collection_members) m
    ON m.collection_id = c.collection_id
  JOIN snap s ON lower(s.filter) = lower(c.collection_type || '.Patching.Required.Last')
             AND s.resource_id = m.resource_id
  GROUP BY c.collection_id, c.label, s.compliance),
sig_dev AS (
  SELECT c.collection_id, c.label, d.signature_version, count(*) AS devices
  FROM cfg c
  JOIN (SELECT DISTINCT collection_id, resource_id FROM collection_members) m
    ON m.collection_id = c.collection_id
  JOIN devices d ON d.resource_id = m.resource_id AND d.signature_version IS NOT NULL
  WHERE c.scep
  GROUP BY c.collection_id, c.label, d.signature_version),
sig_rank AS (SELECT *, row_number() OVER (PARTITION BY collection_id
                                         ORDER BY devices DESC, signature_version ASC) AS rk
             FROM sig_dev),
sig AS (
  SELECT collection_id, label, signature_version, CAST(devices AS BIGINT) AS devices
  FROM sig_rank WHERE rk <= 5
  UNION ALL
  SELECT c.collection_id, c.label, 'Other',
         CAST(coalesce((SELECT sum(devices) FROM sig_rank r WHERE r.collection_id = c.collection_id
                        AND r.rk > 5), 0) AS BIGINT)
  FROM cfg c WHERE c.scep)
"""

COLLECTION_COMPLIANCE_SQL = ("WITH " + _PROFILES_CTE + "," + _CONFIG_CTE +
                             " SELECT collection_id, label, compliance, rows, devices FROM coll_comp")

SIGNATURE_VERSIONS_SQL = ("WITH " + _PROFILES_CTE + "," + _CONFIG_CTE +
                          " SELECT collection_id, label, signature_version, devices FROM sig")

CONFIGURED_METRICS_SQL = ("WITH " + _PROFILES_CTE + "," + _CONFIG_CTE + """
SELECT cc.collection_id, cc.label, 'compliance' AS metric, cc.compliance AS category, cc.rows AS count
FROM coll_comp cc JOIN cfg c ON c.collection_id = cc.collection_id WHERE c.updates_last
UNION ALL
SELECT collection_id, label, 'signature', signature_version, devices FROM sig
""")

READ_COLLECTION_CONFIG_SQL = "WITH " + _CFG_CTE + " SELECT * FROM cfg"

_SEVERITY = """CASE severity WHEN 10 THEN 'Critical' WHEN 8 THEN 'Important' WHEN 6 THEN 'Moderate'
                             WHEN 2 THEN 'Low' ELSE '(Unknown)' END"""

MISSING_UPDATES_SQL = """
WITH rel AS (SELECT r.to_ci_id AS ci_id, r.relation_type
             FROM (SELECT unnest(relations) AS r FROM update_catalog WHERE ci_id = 16900039))
SELECT DISTINCT d.netbios_name AS name,
  CASE WHEN lower(d.operating_system.caption) LIKE '%2003%' THEN '2003'
       WHEN lower(d.operating_system.caption) LIKE '%2008 r2%' THEN '2008 R2'
       WHEN lower(d.operating_system.caption) LIKE '%2008%' THEN '2008'
       WHEN lower(d.operating_system.caption) LIKE '%2012 r2%' THEN '2012 R2'
       WHEN lower(d.operating_system.caption) LIKE '%2012%' THEN '2012'
       ELSE 'Other' END AS os_generation,
  CASE WHEN d.computer_system.roles ILIKE '%Domain_Controller%' THEN 'DC'
       WHEN d.distinguished_name ILIKE '%DC=dmz,DC=kestrel,DC=example%' THEN 'dmz'
       WHEN d.domain ILIKE '%KLAB%' THEN 'lab'
       ELSE 'Other' END AS role,
  CASE WHEN d.operating_system.service_pack LIKE '%1%' THEN '1'
       WHEN d.operating_system.service_pack LIKE '%2%' THEN '2'
       WHEN d.operating_system.service_pack LIKE '%3%' THEN '3'
       WHEN d.operating_system.service_pack LIKE '%4%' THEN '4'
       WHEN d.operating_system.service_pack LIKE '%5%' THEN '5' END AS service_pack,
  d.resource_id, u.ci_id, u.bulletin_id, u.article_id, u.title, u.description,
  timezone('UTC', u.date_revised) AS date_revised,
  """ + _SEVERITY.replace("severity", "u.severity") + """ AS severity
FROM update_states us
JOIN update_catalog u ON u.ci_id = us.ci_id
JOIN devices d ON d.resource_id = us.resource_id
WHERE us.status = 2 AND d.operating_system IS NOT NULL
  AND us.ci_id IN (SELECT ci_id FROM rel WHERE relation_type = 1)
  AND us.resource_id IN (SELECT resource_id FROM collection_members WHERE collection_id = 'KXA00020')
"""

UPDATES_TO_APPLY_SQL = """
WITH rel AS (SELECT r.to_ci_id AS ci_id, r.relation_type
             FROM (SELECT unnest(relations) AS r FROM update_catalog WHERE ci_id = 16900039)),
needed AS (
  SELECT DISTINCT u.bulletin_id, u.article_id, u.title, u.description,
         timezone('UTC', u.date_revised) AS date_revised, """ + _SEVERITY.replace("severity", "u.severity") + """ AS severity
  FROM update_catalog u
  WHERE u.ci_id IN (SELECT ci_id FROM rel WHERE relation_type = 1)
    AND EXISTS (SELECT 1 FROM update_states us WHERE us.ci_id = u.ci_id AND us.status = 2))
SELECT *, CAST(row_number() OVER (ORDER BY severity ASC, bulletin_id ASC NULLS FIRST,
       article_id ASC NULLS FIRST, title ASC NULLS FIRST, description ASC NULLS FIRST,
       date_revised ASC NULLS FIRST) AS INTEGER) AS row_number
FROM needed
"""

UPDATE_GROUP_STATUS_SQL = """
WITH grp AS (SELECT * FROM update_catalog WHERE ci_type = 9
             AND timezone('UTC', date_created) >= TIMESTAMP '2024-01-01'
             AND timezone('UTC', date_created) < TIMESTAMP '2024-02-01'),
sg AS (SELECT ci_id FROM grp WHERE title ILIKE '%serv%req%month%' AND lower(title) NOT LIKE '%office%'
       AND lower(title) NOT LIKE '%pilot%' AND lower(title) NOT LIKE '%critical%'
       ORDER BY date_created DESC, ci_id DESC LIMIT 1),
wg AS (SELECT ci_id FROM grp WHERE title ILIKE '%works%req%month%' AND lower(title) NOT LIKE '%office%'
       AND lower(title) NOT LIKE '%pilot%'
       ORDER BY date_created DESC, ci_id DESC LIMIT 1),
colls AS (SELECT c.collection_id, (SELECT ci_id FROM sg) AS group_id
          FROM (VALUES ('KXA00020'), ('KXA00024')) c(collection_id)
          UNION ALL
          SELECT c.collection_id, (SELECT ci_id FROM wg)
          FROM (VALUES ('KXA00023'), ('KXA00025')) c(collection_id)),
rel AS (SELECT DISTINCT group_id, r.to_ci_id AS ci_id
        FROM (SELECT ci_id AS group_id, unnest(relations) AS r FROM update_catalog WHERE ci_type = 9)
        WHERE r.relation_type = 1),
mem AS (SELECT DISTINCT c.collection_id, c.group_id, m.resource_id
        FROM colls c JOIN collection_members m ON m.collection_id = c.collection_id),
st AS (SELECT m.collection_id, m.resource_id,
              max(CASE WHEN us.status = 2 THEN 1 ELSE 0 END) AS missing,
              max(CASE WHEN us.resource_id IS NOT NULL AND (us.status IS NULL OR us.status = 0)
                       THEN 1 ELSE 0 END) AS unk,
              count(us.resource_id) AS n
       FROM mem m
       LEFT JOIN (SELECT us.*, rel.group_id FROM update_states us JOIN rel ON rel.ci_id = us.ci_id) us
         ON us.resource_id = m.resource_id AND us.group_id = m.group_id
       GROUP BY m.collection_id, m.resource_id),
cnt AS (SELECT collection_id, count(*) AS total,
               count(*) FILTER (WHERE missing = 0 AND (n = 0 OR unk = 1)) AS unknown,
               count(*) FILTER (WHERE missing = 0 AND n > 0 AND unk = 0) AS compliant,
               count(*) FILTER (WHERE missing = 1) AS not_compliant
        FROM st GROUP BY collection_id)
SELECT c.collection_id, dc.name AS collection_name, c.group_id AS ci_id,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total, CAST(coalesce(t.unknown, 0) AS BIGINT) AS unknown,
       CAST(coalesce(t.compliant, 0) AS BIGINT) AS compliant,
       CAST(coalesce(t.not_compliant, 0) AS BIGINT) AS not_compliant,
       CASE WHEN coalesce(t.total, 0) > 0 THEN t.compliant / t.total END AS compliant_share
FROM colls c LEFT JOIN cnt t ON t.collection_id = c.collection_id
LEFT JOIN device_collections dc ON dc.collection_id = c.collection_id
"""

COMPLIANCE_BY_HOST_SQL = ("WITH " + _PROFILES_CTE +
                          " SELECT filter, host, compliance, CAST(count(name) AS BIGINT) AS rows,"
                          " CAST(count(DISTINCT resource_id) AS BIGINT) AS devices"
                          " FROM snap WHERE snapshot_time IS NOT NULL GROUP BY filter, host, compliance")
