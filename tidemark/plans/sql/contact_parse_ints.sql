WITH cells AS (
  UNPIVOT (SELECT "ActiveTrackerCount" FROM contact_export) ON "ActiveTrackerCount" INTO NAME "column" VALUE value
)
SELECT "column", value, (CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END) IS NOT NULL AS ok, CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+') THEN TRY_CAST(trim(value) AS INTEGER) END AS parsed
FROM (SELECT DISTINCT "column", value FROM cells WHERE value IS NOT NULL AND value <> '')
