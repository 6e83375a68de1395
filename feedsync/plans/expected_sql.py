"""Plain SQL statements of what several jobs return, for cross-checking.

Each constant is one DuckDB query over the delivery's tables registered as
views under their own names. The tests run the job on Spark and the SQL on
DuckDB and compare the rows; the SQL is a specification, never executed by
the jobs themselves.
"""

# Benthic export from 2000 on, typed for staging and numbered in read order,
# over-long text rows left out.
STAGED_BENTHIC = """
WITH kept AS (
  SELECT * FROM benthic_snapshot
  WHERE CAST(regexp_replace(SnapshotFolder, '[^0-9]', '', 'g') AS INTEGER) >= 2000
), typed AS (
  SELECT
    NULLIF(SnapshotFolder, '') AS snapshotfolder,
    NULLIF(FileName, '') AS filename,
    CAST(FileRow AS INTEGER) AS filerow,
    NULLIF(Program, '') AS program,
    NULLIF(SampleAgency, '') AS sampleagency,
    NULLIF(StationCode, '') AS stationcode,
    SampleDate AS sampledate,
    NULLIF(CollectionTime, '') AS collectiontime,
    NULLIF(CollectionMethodCode, '') AS collectionmethodcode,
    NULLIF(SampleTypeCode, '') AS sampletypecode,
    CAST(Replicate AS INTEGER) AS replicate,
    NULLIF(LabSampleID, '') AS labsampleid,
    NULLIF(FinalID, '') AS finalid,
    NULLIF(LifeStageCode, '') AS lifestagecode,
    NULLIF(Distinctive, '') AS distinctive,
    CAST(BAResult AS INTEGER) AS baresult,
    CASE WHEN NOT isnan(Result) THEN TRY_CAST(Result AS DECIMAL(38, 8)) END AS result,
    NULLIF(UnitName, '') AS unitname,
    NULLIF(ResultQualCode, '') AS resultqualcode,
    NULLIF(QACode, '') AS qacode,
    NULLIF(ComplianceCode, '') AS compliancecode,
    NULLIF(BatchVerificationCode, '') AS batchverificationcode,
    CASE WHEN IsPrimaryLab THEN 'True' WHEN NOT IsPrimaryLab THEN 'False' END AS isprimarylab,
    NULLIF(SampleComments, '') AS samplecomments
  FROM kept
), numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshotfolder NULLS FIRST, filename NULLS FIRST, filerow NULLS FIRST, program NULLS FIRST, sampleagency NULLS FIRST, stationcode NULLS FIRST, sampledate NULLS FIRST, collectiontime NULLS FIRST, collectionmethodcode NULLS FIRST, sampletypecode NULLS FIRST, replicate NULLS FIRST, labsampleid NULLS FIRST, finalid NULLS FIRST, lifestagecode NULLS FIRST, distinctive NULLS FIRST, baresult NULLS FIRST, result NULLS FIRST, unitname NULLS FIRST, resultqualcode NULLS FIRST, qacode NULLS FIRST, compliancecode NULLS FIRST, batchverificationcode NULLS FIRST, isprimarylab NULLS FIRST, samplecomments NULLS FIRST) - 1 AS INTEGER) AS objectid, *
  FROM typed
)
SELECT * FROM numbered
WHERE NOT coalesce(greatest(
  length(snapshotfolder), length(filename), length(program), length(sampleagency),
  length(stationcode), length(collectiontime), length(collectionmethodcode),
  length(sampletypecode), length(labsampleid), length(finalid), length(lifestagecode),
  length(distinctive), length(unitname), length(resultqualcode), length(qacode),
  length(compliancecode), length(batchverificationcode), length(isprimarylab),
  length(samplecomments)) > 500, false)
"""

# Chemistry export from 2000 on, typed for staging and numbered in read order.
STAGED_CHEMISTRY = """
WITH kept AS (
  SELECT * FROM chemistry_snapshot
  WHERE CAST(regexp_replace(SnapshotFolder, '[^0-9]', '', 'g') AS INTEGER) >= 2000
), typed AS (
  SELECT
    NULLIF(SnapshotFolder, '') AS snapshotfolder,
    NULLIF(FileName, '') AS filename,
    CAST(FileRow AS INTEGER) AS filerow,
    NULLIF(Program, '') AS program,
    NULLIF(StationCode, '') AS stationcode,
    SampleDate AS sampledate,
    NULLIF(CollectionMethodCode, '') AS collectionmethodcode,
    NULLIF(MatrixName, '') AS matrixname,
    NULLIF(AnalyteName, '') AS analytename,
    NULLIF(FractionName, '') AS fractionname,
    NULLIF(UnitName, '') AS unitname,
    CAST(Replicate AS INTEGER) AS replicate,
    CASE WHEN NOT isnan(Result) THEN TRY_CAST(Result AS DECIMAL(38, 8)) END AS result,
    CASE WHEN NOT isnan(MDL) THEN TRY_CAST(MDL AS DECIMAL(38, 8)) END AS mdl,
    CASE WHEN NOT isnan(RL) THEN TRY_CAST(RL AS DECIMAL(38, 8)) END AS rl,
    NULLIF(ResQualCode, '') AS resqualcode,
    CASE WHEN NOT isnan(DilutionFactor) THEN TRY_CAST(DilutionFactor AS DECIMAL(38, 8)) END AS dilutionfactor,
    NULLIF(LabBatch, '') AS labbatch,
    NULLIF(QACode, '') AS qacode,
    NULLIF(Datum, '') AS datum
  FROM kept
), numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshotfolder NULLS FIRST, filename NULLS FIRST, filerow NULLS FIRST, program NULLS FIRST, stationcode NULLS FIRST, sampledate NULLS FIRST, collectionmethodcode NULLS FIRST, matrixname NULLS FIRST, analytename NULLS FIRST, fractionname NULLS FIRST, unitname NULLS FIRST, replicate NULLS FIRST, result NULLS FIRST, mdl NULLS FIRST, rl NULLS FIRST, resqualcode NULLS FIRST, dilutionfactor NULLS FIRST, labbatch NULLS FIRST, qacode NULLS FIRST, datum NULLS FIRST) - 1 AS INTEGER) AS objectid, *
  FROM typed
)
SELECT * FROM numbered
WHERE NOT coalesce(greatest(
  length(snapshotfolder), length(filename), length(program), length(stationcode),
  length(collectionmethodcode), length(matrixname), length(analytename),
  length(fractionname), length(unitname), length(resqualcode), length(labbatch),
  length(qacode), length(datum)) > 500, false)
"""

# Staged benthic rows in unified_taxonomy's shape, invertebrate methods only,
# numbered from the id base in staged order.
TRANSLATED_TAXONOMY = f"""
WITH staged AS ({STAGED_BENTHIC}),
base AS (
  SELECT greatest(
    (SELECT coalesce(max(objectid), 0) FROM unified_taxonomy),
    (SELECT base_id FROM id_registry WHERE table_name = 'unified_taxonomy')) AS b
),
shaped AS (
  SELECT
    s.objectid AS staged_id,
    upper(trim(s.stationcode)) AS stationcode,
    s.sampledate,
    s.collectionmethodcode,
    coalesce(s.replicate, 1) AS replicate,
    coalesce(s.finalid, 'Unknown') AS finalid,
    coalesce(s.lifestagecode, 'X') AS lifestagecode,
    CASE WHEN lower(s.distinctive) = 'yes' THEN 'Yes' ELSE 'No' END AS distinctive,
    s.baresult,
    s.labsampleid,
    s.resultqualcode,
    m.collectionmethodname,
    coalesce(st.countyname, 'Not Recorded') AS countyname,
    'FEED' AS record_origin,
    TIMESTAMP '2023-01-01 00:00:00' AS last_edited_date
  FROM staged s
  LEFT JOIN method_lookup m ON m.collectionmethodcode = s.collectionmethodcode
  LEFT JOIN station_lookup st ON st.stationcode = s.stationcode
  WHERE m.collectionmethodname IN
    ('BMI_RWB', 'BMI_RWB_MCM', 'BMI_TRC', 'BMI_SNARL', 'BMI_CSBP_Comp', 'BMI_CSBP_Trans')
)
SELECT CAST(row_number() OVER (ORDER BY staged_id) + (SELECT b FROM base) AS BIGINT) AS objectid,
  * EXCLUDE (staged_id)
FROM shaped
"""

# unified_taxonomy after the guarded upsert of the deduplicated translation.
SYNCED_TAXONOMY = f"""
WITH tr AS ({TRANSLATED_TAXONOMY}),
src AS (
  SELECT * FROM tr
  WHERE stationcode IS NOT NULL AND sampledate IS NOT NULL AND collectionmethodcode IS NOT NULL
    AND replicate IS NOT NULL AND finalid IS NOT NULL AND lifestagecode IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY stationcode, sampledate, collectionmethodcode, replicate, finalid, lifestagecode
    ORDER BY objectid) = 1
),
j AS (
  SELECT t.*,
    s.objectid AS s_objectid, s.stationcode AS s_stationcode, s.sampledate AS s_sampledate,
    s.collectionmethodcode AS s_collectionmethodcode, s.replicate AS s_replicate,
    s.finalid AS s_finalid, s.lifestagecode AS s_lifestagecode, s.distinctive AS s_distinctive,
    s.baresult AS s_baresult, s.labsampleid AS s_labsampleid, s.resultqualcode AS s_resultqualcode,
    s.collectionmethodname AS s_collectionmethodname, s.countyname AS s_countyname,
    s.record_origin AS s_record_origin, s.last_edited_date AS s_last_edited_date,
    t.stationcode IS NOT NULL AS in_t, s.stationcode IS NOT NULL AS in_s
  FROM unified_taxonomy t
  FULL OUTER JOIN src s
    ON t.stationcode = s.stationcode AND t.sampledate = s.sampledate
    AND t.collectionmethodcode = s.collectionmethodcode AND t.replicate = s.replicate
    AND t.finalid = s.finalid AND t.lifestagecode = s.lifestagecode
),
m AS (
  SELECT *, in_s AND (NOT in_t OR coalesce(record_origin = 'FEED', false)) AS take FROM j
)
SELECT
  CASE WHEN take THEN s_objectid ELSE objectid END AS objectid,
  coalesce(stationcode, s_stationcode) AS stationcode,
  coalesce(sampledate, s_sampledate) AS sampledate,
  coalesce(collectionmethodcode, s_collectionmethodcode) AS collectionmethodcode,
  coalesce(replicate, s_replicate) AS replicate,
  coalesce(finalid, s_finalid) AS finalid,
  coalesce(lifestagecode, s_lifestagecode) AS lifestagecode,
  CASE WHEN take THEN s_distinctive ELSE distinctive END AS distinctive,
  CASE WHEN take THEN s_baresult ELSE baresult END AS baresult,
  CASE WHEN take THEN s_labsampleid ELSE labsampleid END AS labsampleid,
  CASE WHEN take THEN s_resultqualcode ELSE resultqualcode END AS resultqualcode,
  CASE WHEN take THEN s_collectionmethodname ELSE collectionmethodname END AS collectionmethodname,
  CASE WHEN take THEN s_countyname ELSE countyname END AS countyname,
  CASE WHEN take THEN s_record_origin ELSE record_origin END AS record_origin,
  CASE WHEN take THEN s_last_edited_date ELSE last_edited_date END AS last_edited_date,
  CASE WHEN NOT in_t THEN NULL ELSE comments END AS comments
FROM m
"""

# Per export folder: rows, rows whose sample year precedes the folder year,
# and the largest lag.
LATE_ROWS_BY_FOLDER = """
WITH r AS (
  SELECT 'benthic' AS dataset, SnapshotFolder, SampleDate FROM benthic_snapshot
  UNION ALL SELECT 'habitat', SnapshotFolder, SampleDate FROM habitat_snapshot
  UNION ALL SELECT 'chemistry', SnapshotFolder, SampleDate FROM chemistry_snapshot
), y AS (
  SELECT dataset, SnapshotFolder AS snapshotfolder,
    CAST(regexp_replace(SnapshotFolder, '[^0-9]', '', 'g') AS INTEGER) - year(SampleDate) AS lag
  FROM r
)
SELECT dataset, snapshotfolder, count(*) AS rows,
  count(*) FILTER (WHERE lag > 0) AS late_rows,
  CAST(coalesce(max(lag) FILTER (WHERE lag > 0), 0) AS INTEGER) AS max_lag_years
FROM y GROUP BY dataset, snapshotfolder
"""

# Chemistry folders from 2000 on with their year and row count.
PRUNED_CHEMISTRY_FOLDERS = """
SELECT SnapshotFolder AS snapshotfolder,
  CAST(regexp_replace(SnapshotFolder, '[^0-9]', '', 'g') AS INTEGER) AS folder_year,
  count(*) AS rows
FROM chemistry_snapshot
GROUP BY SnapshotFolder
HAVING CAST(regexp_replace(SnapshotFolder, '[^0-9]', '', 'g') AS INTEGER) >= 2000
"""

_TARGET_ROWS = """
  SELECT 'unified_taxonomy' AS target, stationcode, sampledate, record_origin FROM unified_taxonomy
  UNION ALL SELECT 'unified_algae', stationcode, sampledate, record_origin FROM unified_algae
  UNION ALL SELECT 'unified_phab', stationcode, sampledate, record_origin FROM unified_phab
  UNION ALL SELECT 'unified_chemistry', stationcode, sampledate, record_origin FROM unified_chemistry
"""

# Share of each target's rows per owner; NULL owner is its own group.
FEED_SHARE_BY_TARGET = f"""
WITH t AS ({_TARGET_ROWS}), c AS (
  SELECT target, record_origin, count(*) AS rows FROM t GROUP BY target, record_origin
)
SELECT target, record_origin, rows, rows / sum(rows) OVER (PARTITION BY target) AS share FROM c
"""

# Rows, feed-owned rows and distinct sample dates per target, station and year.
ROWS_PER_STATION_YEAR = f"""
WITH t AS ({_TARGET_ROWS})
SELECT target, stationcode, CAST(year(sampledate) AS INTEGER) AS sample_year, count(*) AS rows,
  count(*) FILTER (WHERE record_origin = 'FEED') AS feed_rows,
  count(DISTINCT sampledate) AS samples
FROM t GROUP BY target, stationcode, year(sampledate)
"""

# Station codes in the targets that the station lookup lacks.
STATIONS_MISSING_FROM_LOOKUP = f"""
WITH t AS ({_TARGET_ROWS})
SELECT target, stationcode, count(*) AS rows FROM t
WHERE stationcode NOT IN (SELECT stationcode FROM station_lookup)
GROUP BY target, stationcode
"""

# Per target: the id high-water mark, the registry floor and the id base.
ID_HIGH_WATER = """
WITH m AS (
  SELECT 'unified_taxonomy' AS table_name, coalesce(max(objectid), 0) AS max_objectid FROM unified_taxonomy
  UNION ALL SELECT 'unified_algae', coalesce(max(objectid), 0) FROM unified_algae
  UNION ALL SELECT 'unified_phab', coalesce(max(objectid), 0) FROM unified_phab
  UNION ALL SELECT 'unified_chemistry', coalesce(max(objectid), 0) FROM unified_chemistry
)
SELECT m.table_name, CAST(m.max_objectid AS BIGINT) AS max_objectid, r.base_id AS floor,
  CASE WHEN r.base_id IS NULL THEN NULL ELSE greatest(m.max_objectid, r.base_id) END AS base
FROM m LEFT JOIN id_registry r ON r.table_name = m.table_name
"""

# Taxon names that differ only in case or white space.
TAXA_NAME_VARIANTS = f"""
WITH s AS ({STAGED_BENTHIC}), n AS (
  SELECT finalid,
    lower(trim(regexp_replace(finalid, '[\\s\\x{{00A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x{{0085}}]+', ' ', 'g'), ' ')) AS normal
  FROM s WHERE finalid IS NOT NULL
)
SELECT normal, count(DISTINCT finalid) AS variants, count(*) AS rows
FROM n GROUP BY normal HAVING count(DISTINCT finalid) >= 2
"""

# Chemistry result keys that repeat with different results.
RESUBMITTED_RESULTS = f"""
WITH s AS ({STAGED_CHEMISTRY})
SELECT stationcode, sampledate, matrixname, analytename, fractionname, replicate,
  count(DISTINCT result) + max(CASE WHEN result IS NULL THEN 1 ELSE 0 END) AS versions,
  count(*) AS rows, min(result) AS min_result, max(result) AS max_result
FROM s
GROUP BY stationcode, sampledate, matrixname, analytename, fractionname, replicate
HAVING count(DISTINCT result) + max(CASE WHEN result IS NULL THEN 1 ELSE 0 END) >= 2
"""

# Staged benthic rows that reach neither benthic target, with the reason.
UNROUTED_BENTHIC_ROWS = f"""
WITH s AS ({STAGED_BENTHIC})
SELECT s.objectid, s.collectionmethodcode,
  CASE WHEN s.collectionmethodcode IS NULL THEN 'no_code'
       WHEN m.collectionmethodname IS NULL THEN 'unknown_code'
       ELSE 'other_method' END AS reason
FROM s LEFT JOIN method_lookup m ON m.collectionmethodcode = s.collectionmethodcode
WHERE s.collectionmethodcode IS NULL OR m.collectionmethodname IS NULL
  OR m.collectionmethodname NOT IN ('BMI_RWB', 'BMI_RWB_MCM', 'BMI_TRC', 'BMI_SNARL',
    'BMI_CSBP_Comp', 'BMI_CSBP_Trans', 'Algae_EMAP', 'Algae_RWB', 'Algae_SWAMP', 'Algae_Regional')
"""

# One translated taxonomy row per key, the lowest new id.
DEDUPED_TAXONOMY = f"""
SELECT * FROM ({TRANSLATED_TAXONOMY})
QUALIFY row_number() OVER (
  PARTITION BY stationcode, sampledate, collectionmethodcode, replicate, finalid, lifestagecode
  ORDER BY objectid) = 1
"""

# Translated taxonomy rows whose key repeats, with the key's row count.
DUPLICATE_TAXONOMY_KEYS = f"""
SELECT * FROM (
  SELECT objectid, stationcode, sampledate, collectionmethodcode, replicate, finalid, lifestagecode,
    count(*) OVER (PARTITION BY stationcode, sampledate, collectionmethodcode, replicate, finalid,
      lifestagecode) AS count
  FROM ({TRANSLATED_TAXONOMY})
) WHERE count > 1
"""

# Habitat export from 2000 on, typed for staging and numbered in read order.
STAGED_HABITAT = """
WITH kept AS (
  SELECT * FROM habitat_snapshot
  WHERE CAST(regexp_replace(SnapshotFolder, '[^0-9]', '', 'g') AS INTEGER) >= 2000
), typed AS (
  SELECT
    NULLIF(SnapshotFolder, '') AS snapshotfolder,
    NULLIF(FileName, '') AS filename,
    CAST(FileRow AS INTEGER) AS filerow,
    NULLIF(Program, '') AS program,
    NULLIF(StationCode, '') AS stationcode,
    SampleDate AS sampledate,
    NULLIF(CollectionMethodCode, '') AS collectionmethodcode,
    NULLIF(MatrixName, '') AS matrixname,
    NULLIF(AnalyteName, '') AS analytename,
    NULLIF(FractionName, '') AS fractionname,
    NULLIF(UnitName, '') AS unitname,
    NULLIF(LocationCode, '') AS locationcode,
    CAST(Replicate AS INTEGER) AS replicate,
    NULLIF(VariableResult, '') AS variableresult,
    CASE WHEN NOT isnan(Result) THEN TRY_CAST(Result AS DECIMAL(38, 8)) END AS result,
    NULLIF(ResQualCode, '') AS resqualcode,
    NULLIF(QACode, '') AS qacode,
    NULLIF(ComplianceCode, '') AS compliancecode,
    NULLIF(SampleComments, '') AS samplecomments
  FROM kept
), numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY snapshotfolder NULLS FIRST, filename NULLS FIRST,
    filerow NULLS FIRST, program NULLS FIRST, stationcode NULLS FIRST, sampledate NULLS FIRST,
    collectionmethodcode NULLS FIRST, matrixname NULLS FIRST, analytename NULLS FIRST,
    fractionname NULLS FIRST, unitname NULLS FIRST, locationcode NULLS FIRST, replicate NULLS FIRST,
    variableresult NULLS FIRST, result NULLS FIRST, resqualcode NULLS FIRST, qacode NULLS FIRST,
    compliancecode NULLS FIRST, samplecomments NULLS FIRST) - 1 AS INTEGER) AS objectid, *
  FROM typed
)
SELECT * FROM numbered
WHERE NOT coalesce(greatest(
  length(snapshotfolder), length(filename), length(program), length(stationcode),
  length(collectionmethodcode), length(matrixname), length(analytename), length(fractionname),
  length(unitname), length(locationcode), length(variableresult), length(resqualcode),
  length(qacode), length(compliancecode), length(samplecomments)) > 500, false)
"""

# Staged chemistry rows in unified_chemistry's shape with the station looked
# up on code and datum, numbered from the id base in staged order.
TRANSLATED_CHEMISTRY = f"""
WITH staged AS ({STAGED_CHEMISTRY}),
base AS (
  SELECT greatest(
    (SELECT coalesce(max(objectid), 0) FROM unified_chemistry),
    (SELECT base_id FROM id_registry WHERE table_name = 'unified_chemistry')) AS b
),
shaped AS (
  SELECT s.objectid AS staged_id,
    upper(trim(s.stationcode)) AS stationcode, s.sampledate, s.matrixname, s.analytename,
    s.fractionname, s.replicate, s.unitname, CAST(s.result AS DOUBLE) AS result,
    CAST(s.mdl AS DOUBLE) AS mdl, CAST(s.rl AS DOUBLE) AS rl, s.resqualcode, s.labbatch,
    st.latitude, st.longitude, 'FEED' AS record_origin,
    TIMESTAMP '2023-01-01 00:00:00' AS last_edited_date
  FROM staged s
  LEFT JOIN station_lookup st ON st.stationcode = s.stationcode AND st.datum = s.datum
)
SELECT CAST(row_number() OVER (ORDER BY staged_id) + (SELECT b FROM base) AS BIGINT) AS objectid,
  * EXCLUDE (staged_id)
FROM shaped
"""

# Staged benthic rows in unified_algae's shape, algae methods only.
TRANSLATED_ALGAE = f"""
WITH staged AS ({STAGED_BENTHIC}),
base AS (
  SELECT greatest(
    (SELECT coalesce(max(objectid), 0) FROM unified_algae),
    (SELECT base_id FROM id_registry WHERE table_name = 'unified_algae')) AS b
),
shaped AS (
  SELECT s.objectid AS staged_id,
    upper(trim(s.stationcode)) AS stationcode, s.sampledate, s.collectionmethodcode,
    coalesce(s.replicate, 1) AS replicate, s.sampletypecode,
    coalesce(s.finalid, 'Unknown') AS finalid, s.baresult, CAST(s.result AS DOUBLE) AS result,
    coalesce(s.unitname, 'cells/cm2') AS unitname, s.labsampleid, s.resultqualcode,
    m.collectionmethodname, coalesce(st.countyname, 'Not Recorded') AS countyname,
    'FEED' AS record_origin, TIMESTAMP '2023-01-01 00:00:00' AS last_edited_date
  FROM staged s
  LEFT JOIN method_lookup m ON m.collectionmethodcode = s.collectionmethodcode
  LEFT JOIN station_lookup st ON st.stationcode = s.stationcode
  WHERE m.collectionmethodname IN ('Algae_EMAP', 'Algae_RWB', 'Algae_SWAMP', 'Algae_Regional')
)
SELECT CAST(row_number() OVER (ORDER BY staged_id) + (SELECT b FROM base) AS BIGINT) AS objectid,
  * EXCLUDE (staged_id)
FROM shaped
"""

# Staged habitat rows in unified_phab's shape; phab has no id counter.
TRANSLATED_PHAB = f"""
WITH staged AS ({STAGED_HABITAT})
SELECT s.objectid AS staged_id,
  upper(trim(s.stationcode)) AS stationcode, s.sampledate, s.analytename, s.locationcode,
  coalesce(s.replicate, 1) AS replicate, s.fractionname, s.unitname, s.variableresult,
  CAST(CASE WHEN s.result = -88 THEN NULL ELSE s.result END AS DOUBLE) AS result,
  s.resqualcode, m.collectionmethodname, 'FEED' AS record_origin,
  TIMESTAMP '2023-01-01 00:00:00' AS last_edited_date
FROM staged s
LEFT JOIN method_lookup m ON m.collectionmethodcode = s.collectionmethodcode
"""

# unified_phab after the guarded upsert: inserts get no objectid, updates
# keep the target's; the lowest staged id picks each key's row.
SYNCED_PHAB = f"""
WITH tr AS ({TRANSLATED_PHAB}),
src AS (
  SELECT * FROM tr
  WHERE stationcode IS NOT NULL AND sampledate IS NOT NULL AND analytename IS NOT NULL
    AND locationcode IS NOT NULL AND replicate IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY stationcode, sampledate, analytename, locationcode, replicate ORDER BY staged_id) = 1
),
j AS (
  SELECT t.*, s.stationcode AS s_stationcode, s.sampledate AS s_sampledate,
    s.analytename AS s_analytename, s.locationcode AS s_locationcode, s.replicate AS s_replicate,
    s.fractionname AS s_fractionname, s.unitname AS s_unitname, s.variableresult AS s_variableresult,
    s.result AS s_result, s.resqualcode AS s_resqualcode,
    s.collectionmethodname AS s_collectionmethodname, s.record_origin AS s_record_origin,
    s.last_edited_date AS s_last_edited_date,
    t.stationcode IS NOT NULL AS in_t, s.stationcode IS NOT NULL AS in_s
  FROM unified_phab t
  FULL OUTER JOIN src s
    ON t.stationcode = s.stationcode AND t.sampledate = s.sampledate
    AND t.analytename = s.analytename AND t.locationcode = s.locationcode
    AND t.replicate = s.replicate
),
m AS (SELECT *, in_s AND (NOT in_t OR coalesce(record_origin = 'FEED', false)) AS take FROM j)
SELECT
  CASE WHEN NOT in_t THEN NULL ELSE objectid END AS objectid,
  coalesce(stationcode, s_stationcode) AS stationcode,
  coalesce(sampledate, s_sampledate) AS sampledate,
  coalesce(analytename, s_analytename) AS analytename,
  coalesce(locationcode, s_locationcode) AS locationcode,
  coalesce(replicate, s_replicate) AS replicate,
  CASE WHEN take THEN s_fractionname ELSE fractionname END AS fractionname,
  CASE WHEN take THEN s_unitname ELSE unitname END AS unitname,
  CASE WHEN take THEN s_variableresult ELSE variableresult END AS variableresult,
  CASE WHEN take THEN s_result ELSE result END AS result,
  CASE WHEN take THEN s_resqualcode ELSE resqualcode END AS resqualcode,
  CASE WHEN take THEN s_collectionmethodname ELSE collectionmethodname END AS collectionmethodname,
  CASE WHEN take THEN s_record_origin ELSE record_origin END AS record_origin,
  CASE WHEN take THEN s_last_edited_date ELSE last_edited_date END AS last_edited_date
FROM m
"""

# Per target: translated rows, distinct keys (NULL equals NULL), repeated
# keys and the rows sharing a repeated key.
DUPLICATE_KEYS_BY_DATASET = f"""
WITH k AS (
  SELECT 'unified_taxonomy' AS target, count(*) AS n FROM ({TRANSLATED_TAXONOMY})
  GROUP BY stationcode, sampledate, collectionmethodcode, replicate, finalid, lifestagecode
  UNION ALL
  SELECT 'unified_algae', count(*) FROM ({TRANSLATED_ALGAE})
  GROUP BY stationcode, sampledate, collectionmethodcode, replicate, sampletypecode, finalid
  UNION ALL
  SELECT 'unified_phab', count(*) FROM ({TRANSLATED_PHAB})
  GROUP BY stationcode, sampledate, analytename, locationcode, replicate
  UNION ALL
  SELECT 'unified_chemistry', count(*) FROM ({TRANSLATED_CHEMISTRY})
  GROUP BY stationcode, sampledate, matrixname, analytename, fractionname, replicate
)
SELECT target, sum(n) AS translated_rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n > 1) AS repeated_keys,
  coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_repeats
FROM k GROUP BY target
"""
