"""The monitoring reports as plain SQL over the shared tables."""

WATER_QUALITY_TRENDS = """
WITH v AS (
  SELECT stationcode, matrixname, analytename, fractionname, unitname, year(sampledate) AS year,
    CASE WHEN coalesce(result::VARCHAR, 'nan') = 'nan' AND resqualcode = 'ND' THEN mdl / 2 ELSE result END AS value
  FROM unified_chemistry),
y AS (
  SELECT stationcode, matrixname, analytename, fractionname, unitname, year, round(quantile_cont(value, 0.5), 6) AS m
  FROM v WHERE isfinite(value) GROUP BY ALL),
p AS (
  SELECT a.stationcode, a.matrixname, a.analytename, a.fractionname, a.unitname,
    quantile_cont((b.m - a.m) / (b.year - a.year), 0.5) AS slope, sum(sign(b.m - a.m))::BIGINT AS s
  FROM y a JOIN y b ON a.stationcode = b.stationcode AND a.matrixname = b.matrixname AND a.analytename = b.analytename
    AND a.fractionname = b.fractionname AND a.unitname IS NOT DISTINCT FROM b.unitname AND a.year < b.year
  GROUP BY ALL),
t AS (
  SELECT stationcode, matrixname, analytename, fractionname, unitname, sum(t) AS n, min(f) AS f, max(l) AS l,
    sum(t * (t - 1) * (2 * t + 5)) AS ties
  FROM (SELECT stationcode, matrixname, analytename, fractionname, unitname, m, count(*) AS t, min(year) AS f, max(year) AS l
        FROM y GROUP BY ALL) GROUP BY ALL)
SELECT p.stationcode, p.matrixname, p.analytename, p.fractionname, p.unitname, t.n::BIGINT AS years, t.f::INT AS first_year,
  t.l::INT AS last_year, p.slope, p.s AS kendall_s,
  CASE WHEN p.s = 0 THEN 0.0 ELSE (p.s - sign(p.s)) / sqrt((t.n * (t.n - 1) * (2 * t.n + 5) - t.ties) / 18) END AS z
FROM p JOIN t ON p.stationcode = t.stationcode AND p.matrixname = t.matrixname AND p.analytename = t.analytename
  AND p.fractionname = t.fractionname AND p.unitname IS NOT DISTINCT FROM t.unitname
"""

TAXONOMY_WITH_CHEMISTRY = """
WITH s AS (SELECT DISTINCT stationcode, sampledate FROM unified_taxonomy),
c AS (
  SELECT s.sampledate AS at, c.*, row_number() OVER (
    PARTITION BY s.stationcode, s.sampledate, matrixname, analytename, fractionname
    ORDER BY abs(epoch_us(c.sampledate) - epoch_us(s.sampledate)), c.sampledate, replicate, objectid) AS k
  FROM s JOIN unified_chemistry c ON s.stationcode = c.stationcode
    AND abs(epoch_us(c.sampledate) - epoch_us(s.sampledate)) <= 720 * 3600000000)
SELECT s.stationcode, s.sampledate, matrixname, analytename, fractionname, objectid AS chemistry_objectid,
  c.sampledate AS measured_at, result, unitname, resqualcode
FROM s LEFT JOIN c ON s.stationcode = c.stationcode AND s.sampledate = c.at AND c.k = 1
"""

HABITAT_VISIT_METRICS = """
WITH r AS (
  SELECT *, CASE WHEN isfinite(result) THEN result END AS number, nullif(variableresult, '') AS category FROM unified_phab),
n AS (
  SELECT stationcode, sampledate, analytename, unitname, category, count(*) AS n FROM r WHERE category IS NOT NULL GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY stationcode, sampledate, analytename, unitname ORDER BY n DESC, category) AS k FROM n),
m AS (
  SELECT stationcode, sampledate, analytename, unitname, count(DISTINCT locationcode) AS locations, count(number) AS measured,
    round(avg(number), 6) AS mean_result, round(stddev_samp(number), 6) AS sd_result, count(category) AS categorized
  FROM r GROUP BY ALL)
SELECT m.*, category AS top_category, n / categorized AS top_share
FROM m LEFT JOIN top ON k = 1 AND m.stationcode = top.stationcode AND m.sampledate = top.sampledate
  AND m.analytename = top.analytename AND m.unitname IS NOT DISTINCT FROM top.unitname
"""
