"""Reference SQL, in DuckDB's dialect, for jobs whose result SQL can state.

Each constant computes the same rows as the job of the same name, over the
stored tables registered as views under their own names. The tests run both
and compare. The SQL is written relationally (unnest and group) rather than
with the array expressions the jobs use, so the two are independent.
"""

from __future__ import annotations

# Valid reports, their stems, and the distinct valid stems with a row id.
_STEMS = """
WITH valid AS (
    SELECT report_id, received_at,
           Machine.Stem AS Stem,
           Machine.SpeciesGroupDefinition AS SpeciesGroupDefinition,
           Machine.ObjectDefinition[1].ObjectUserID._VALUE AS worksite_id
    FROM harvest_reports
    WHERE Machine IS NOT NULL AND len(Machine.Stem) > 0
      AND len(Machine.SpeciesGroupDefinition) > 0
      AND Machine.ObjectDefinition[1].ObjectUserID._VALUE IS NOT NULL
),
exploded AS (
    SELECT report_id, worksite_id, unnest(Stem) AS stem FROM valid
),
valid_stems AS (
    SELECT * FROM exploded
    WHERE stem IS NOT NULL AND len(stem.StemCoordinates) > 0
      AND stem.SingleTreeProcessedStem IS NOT NULL
      AND stem.SingleTreeProcessedStem.Log[1].LogMeasurement IS NOT NULL
),
stems AS (
    SELECT row_number() OVER () AS sid, worksite_id, stem
    FROM (SELECT DISTINCT worksite_id, stem FROM valid_stems)
),
logs AS (
    SELECT sid, unnest(stem.SingleTreeProcessedStem.Log) AS log FROM stems
),
sub_entries AS (
    SELECT sid, e._VALUE AS v
    FROM (SELECT sid, unnest(log.LogVolume) AS e FROM logs)
    WHERE e._logVolumeCategory = 'm3sub'
),
measures AS (
    SELECT s.worksite_id, s.stem.StemKey AS stem_key,
           (SELECT sum(log.LogMeasurement.LogLength) FROM logs l WHERE l.sid = s.sid) AS Length,
           v.Volume, s.stem.SingleTreeProcessedStem.DBH AS DBH,
           s.stem.SpeciesGroupKey AS species_key, v.entries, s.sid
    FROM stems s
    JOIN (SELECT sid, sum(v) AS Volume, count(*) AS entries FROM sub_entries GROUP BY sid) v
      ON v.sid = s.sid
),
species AS (
    SELECT DISTINCT worksite_id AS ID, d.SpeciesGroupName AS SpeciesGroupName,
           d.SpeciesGroupKey AS GroupKey
    FROM (SELECT worksite_id, unnest(SpeciesGroupDefinition) AS d
          FROM valid
          WHERE report_id IN (SELECT report_id FROM valid_stems))
),
attached AS (
    SELECT m.worksite_id, m.stem_key, m.Length, m.Volume, m.DBH, m.species_key,
           sp.SpeciesGroupName, m.sid
    FROM measures m
    JOIN (SELECT ID, GroupKey, min(SpeciesGroupName) AS SpeciesGroupName
          FROM species WHERE GroupKey IS NOT NULL GROUP BY ID, GroupKey) sp
      ON sp.ID = m.worksite_id AND sp.GroupKey = m.species_key
)
"""

WORKSITE_SUMMARY_SQL = _STEMS + """
SELECT worksite_id AS id, latitude, longitude, stems
FROM (
    SELECT worksite_id,
           stem.StemCoordinates[1].Latitude._VALUE AS latitude,
           stem.StemCoordinates[1].Longitude._VALUE AS longitude,
           count(*) OVER (PARTITION BY worksite_id) AS stems,
           row_number() OVER (
               PARTITION BY worksite_id
               ORDER BY stem.StemKey NULLS LAST,
                        stem.StemCoordinates[1].Latitude._VALUE NULLS LAST,
                        stem.StemCoordinates[1].Longitude._VALUE NULLS LAST) AS rn
    FROM stems
)
WHERE rn = 1
"""

DEDUP_STEMS_COUNT_SQL = _STEMS + "SELECT count(*) AS n FROM stems"

STEM_MEASURES_SQL = _STEMS + """
SELECT worksite_id, stem_key, Length, Volume, DBH, species_key FROM measures
"""

STEM_MEASURES_FIRST_LOG_SQL = _STEMS + """
SELECT m.worksite_id, m.stem_key,
       s.stem.SingleTreeProcessedStem.Log[1].LogMeasurement.LogLength * m.entries AS Length,
       m.Volume, m.DBH, m.species_key
FROM measures m JOIN stems s ON s.sid = m.sid
"""

ATTACH_SPECIES_SQL = _STEMS + """
SELECT worksite_id, stem_key, Length, Volume, DBH, species_key, SpeciesGroupName FROM attached
"""

STEM_DATASET_SQL = _STEMS + """
SELECT Length, Volume, DBH, SpeciesGroupName FROM attached
"""

SPECIES_GROUPS_SQL = _STEMS + "SELECT ID, SpeciesGroupName, GroupKey FROM species"

# Species label: the first vocabulary word found in the lower-cased name.
_LABEL = """CASE WHEN SpeciesGroupName IS NULL THEN 'unknown'
     WHEN contains(lower(SpeciesGroupName), 'gran') THEN 'gran'
     WHEN contains(lower(SpeciesGroupName), 'tall') THEN 'tall'
     WHEN contains(lower(SpeciesGroupName), 'björk') THEN 'björk'
     WHEN contains(lower(SpeciesGroupName), 'löv') THEN 'löv'
     WHEN contains(lower(SpeciesGroupName), 'contorta') THEN 'contorta'
     ELSE 'unknown' END"""

WORKSITE_BOUNDING_BOX_SQL = _STEMS + """
SELECT worksite_id, min(lat) AS min_lat, max(lat) AS max_lat, min(lon) AS min_lon,
       max(lon) AS max_lon, avg(lat) AS mean_lat, avg(lon) AS mean_lon,
       count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS positioned
FROM (SELECT worksite_id, stem.StemCoordinates[1].Latitude._VALUE AS lat,
             stem.StemCoordinates[1].Longitude._VALUE AS lon FROM stems)
GROUP BY worksite_id
"""

DUPLICATE_STEM_AUDIT_SQL = _STEMS + """
SELECT v.worksite_id, v.received, d.distinct_stems, v.received - d.distinct_stems AS repeated,
       d.distinct_keys
FROM (SELECT worksite_id, count(*) AS received FROM valid_stems GROUP BY worksite_id) v
JOIN (SELECT worksite_id, count(*) AS distinct_stems, count(DISTINCT stem.StemKey) AS distinct_keys
      FROM stems GROUP BY worksite_id) d USING (worksite_id)
"""

CONFLICTING_STEM_VERSIONS_SQL = _STEMS + """
SELECT worksite_id, stem.StemKey AS stem_key, count(*) AS versions,
       list_sort(list_distinct(list(stem.SingleTreeProcessedStem.DBH))) AS dbh_values
FROM stems GROUP BY worksite_id, stem.StemKey HAVING count(*) >= 2
"""

TOP_WORKSITES_BY_VOLUME_SQL = _STEMS + """
SELECT CAST(row_number() OVER (ORDER BY volume DESC, worksite_id) AS INTEGER) AS rank,
       worksite_id, volume, stems
FROM (SELECT worksite_id, sum(Volume) AS volume, count(*) AS stems FROM measures GROUP BY worksite_id)
WHERE volume IS NOT NULL
ORDER BY rank LIMIT 10
"""

WORKSITE_SPECIES_VOLUME_SQL = _STEMS + f"""
SELECT worksite_id, label, count(*) AS stems, sum(Volume) AS volume, avg(DBH) AS mean_dbh
FROM (SELECT *, {_LABEL} AS label FROM attached)
GROUP BY worksite_id, label
"""

DBH_CLASS_DISTRIBUTION_SQL = _STEMS + f"""
SELECT label, dbh_class, count(*) AS stems, sum(Volume) AS volume, avg(Length) AS mean_length
FROM (SELECT *, {_LABEL} AS label, CAST(floor(DBH / 20) * 20 AS BIGINT) AS dbh_class FROM attached)
GROUP BY label, dbh_class
"""

STEMS_WITHOUT_VOLUME_SQL = _STEMS + """
SELECT s.worksite_id AS id, s.n AS summary_stems, coalesce(a.n, 0) AS dataset_stems,
       s.n - coalesce(m.n, 0) AS no_m3sub, coalesce(m.n, 0) - coalesce(a.n, 0) AS no_species
FROM (SELECT worksite_id, count(*) AS n FROM stems GROUP BY worksite_id) s
LEFT JOIN (SELECT worksite_id, count(*) AS n FROM measures GROUP BY worksite_id) m USING (worksite_id)
LEFT JOIN (SELECT worksite_id, count(*) AS n FROM attached GROUP BY worksite_id) a USING (worksite_id)
"""

WORKSITE_DATASET_SQL = _STEMS + """
SELECT worksite_id, min(Length) AS min_length, max(Length) AS max_length,
       avg(Length) AS mean_length, count(*) AS trees
FROM attached GROUP BY worksite_id
"""

SPECIES_PERCENTAGES_SQL = _STEMS + """
SELECT worksite_id, SpeciesGroupName, count(*) AS stems,
       CAST(count(*) AS DOUBLE) * 100.0 / sum(count(*)) OVER (PARTITION BY worksite_id) AS percent
FROM attached GROUP BY worksite_id, SpeciesGroupName
"""

FILTER_HARVEST_DATES_SQL = _STEMS + """
SELECT a.worksite_id, a.stem_key, s.stem.HarvestDate AS harvest_date, a.Length, a.Volume, a.DBH,
       a.SpeciesGroupName
FROM attached a JOIN stems s ON s.sid = a.sid
WHERE s.stem.HarvestDate >= DATE '2025-06-01' AND s.stem.HarvestDate < DATE '2025-09-01'
"""

LATE_REPORT_AUDIT_SQL = _STEMS + """
SELECT worksite_id, count(*) AS reports,
       count(*) FILTER (WHERE epoch_us(received_at) >
                        ((last_harvest - DATE '1970-01-01') + 31) * 86400000000) AS late,
       CAST(max(CAST(floor(epoch_us(received_at) / 86400000000) AS BIGINT)
                - (last_harvest - DATE '1970-01-01')) AS INTEGER) AS max_delay_days
FROM (SELECT worksite_id, received_at,
             (SELECT max(s.HarvestDate) FROM (SELECT unnest(Stem) AS s)) AS last_harvest
      FROM valid)
WHERE last_harvest IS NOT NULL
GROUP BY worksite_id
"""

# Distinct valid stems with their first arrival, and the measures the stem register keeps.
_VERSIONS = """
WITH valid AS (
    SELECT report_id, received_at, Machine.Stem AS Stem,
           Machine.ObjectDefinition[1].ObjectUserID._VALUE AS worksite_id
    FROM harvest_reports
    WHERE len(Machine.Stem) > 0 AND len(Machine.SpeciesGroupDefinition) > 0
      AND Machine.ObjectDefinition[1].ObjectUserID._VALUE IS NOT NULL
),
occurrences AS (
    SELECT worksite_id, report_id, received_at, generate_subscripts(Stem, 1) AS place, unnest(Stem) AS stem FROM valid
),
firsts AS (
    SELECT worksite_id, stem, received_at, report_id, place,
           row_number() OVER (PARTITION BY worksite_id, stem ORDER BY received_at, report_id, place) AS nth
    FROM occurrences
    WHERE len(stem.StemCoordinates) > 0 AND stem.SingleTreeProcessedStem IS NOT NULL
      AND stem.SingleTreeProcessedStem.Log[1].LogMeasurement IS NOT NULL
),
versions AS (
    SELECT worksite_id, stem, received_at, report_id, place, stem.StemKey AS stem_key, stem.HarvestDate AS harvest_date,
           list_sum([l.LogMeasurement.LogLength FOR l IN stem.SingleTreeProcessedStem.Log])::BIGINT AS Length,
           list_sum([e._VALUE FOR e IN flatten([l.LogVolume FOR l IN stem.SingleTreeProcessedStem.Log IF l.LogVolume IS NOT NULL])
                     IF e._logVolumeCategory = 'm3sub']) AS Volume,
           CASE WHEN stem.StemKey IS NULL THEN stem END AS alone
    FROM firsts WHERE nth = 1
)
"""

CURRENT_STEMS_SQL = _VERSIONS + """
SELECT worksite_id, stem_key, versions, received_at AT TIME ZONE 'UTC', harvest_date, Length, Volume,
       stem.SingleTreeProcessedStem.DBH, stem.SpeciesGroupKey
FROM (
    SELECT *, count(*) OVER (PARTITION BY worksite_id, stem_key, alone) AS versions,
           row_number() OVER (PARTITION BY worksite_id, stem_key, alone ORDER BY received_at DESC, report_id DESC, place DESC) AS newest
    FROM versions
)
WHERE newest = 1
"""

# The register is built anew for each month's end.
VOLUME_RESTATEMENTS_SQL = _VERSIONS + """,
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH)) AS as_of FROM valid
),
registers AS (
    SELECT as_of, harvest_date, Volume,
           row_number() OVER (PARTITION BY as_of, worksite_id, stem_key, alone ORDER BY received_at DESC, report_id DESC, place DESC) AS newest
    FROM months JOIN versions ON received_at < as_of + INTERVAL 1 MONTH
),
held AS (
    SELECT as_of::DATE AS as_of, date_trunc('month', harvest_date)::DATE AS harvest_month, count(*) AS stems, sum(Volume) AS volume
    FROM registers WHERE newest = 1 GROUP BY ALL
),
since AS (SELECT harvest_month, min(as_of) AS first FROM held GROUP BY harvest_month)
SELECT s.harvest_month, m.as_of::DATE, coalesce(h.stems, 0), h.volume
FROM since s JOIN months m ON m.as_of >= s.first
LEFT JOIN held h ON h.as_of = m.as_of::DATE AND h.harvest_month IS NOT DISTINCT FROM s.harvest_month
"""

DATASET_REFRESH_PLAN_SQL = _VERSIONS + """,
accepted AS (
    SELECT name, request_id, worksites FROM (
        SELECT *, row_number() OVER (PARTITION BY name ORDER BY requested_at, request_id) AS nth
        FROM (SELECT DISTINCT ON (request_id) * FROM extract_requests)
        WHERE NOT regexp_matches(name, '[/\\\\*?\\[]') AND trim(name) <> ''
    ) WHERE nth = 1
),
stored AS (
    SELECT regexp_extract(path, '^hdfs://skog-nn01:8020/datasets/([^/]+)\\.parquet/', 1) AS name, max(modificationTime) AS last_modified
    FROM dataset_files GROUP BY 1 HAVING bool_or(regexp_matches(path, '^hdfs://skog-nn01:8020/datasets/[^/]+\\.parquet/_SUCCESS$'))
),
lacking AS (
    SELECT a.name, count(*) AS n
    FROM (SELECT DISTINCT name, unnest(worksites) AS worksite_id FROM accepted) a
    JOIN versions v USING (worksite_id) LEFT JOIN stored s ON s.name = a.name
    WHERE s.last_modified IS NULL OR v.received_at > s.last_modified GROUP BY a.name
)
SELECT a.name, a.request_id, s.last_modified AT TIME ZONE 'UTC', coalesce(l.n, 0),
       CASE WHEN s.last_modified IS NULL THEN 'missing' WHEN l.n > 0 THEN 'outdated' ELSE 'current' END
FROM accepted a LEFT JOIN stored s USING (name) LEFT JOIN lacking l USING (name)
"""
