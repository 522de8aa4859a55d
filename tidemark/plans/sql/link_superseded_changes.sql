WITH wm AS (
  SELECT coalesce(
    (SELECT max(epoch_us(LastSystemModstamp)) FROM sync_state WHERE StateName = 'ContentDocumentLinkSync'),
    epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS us
),
raw AS (
  SELECT *, trim(SystemModstamp) AS t, TRY_CAST(trim(SystemModstamp) AS DOUBLE) AS ms
  FROM document_links
),
prep AS (
  SELECT *,
    coalesce(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND ms >= -62135596800000 AND ms < 253402300800000, false) AS valid,
    (Id IS NULL OR Id = '' OR ContentDocumentId IS NULL OR ContentDocumentId = ''
     OR SystemModstamp IS NULL) AS missing
  FROM raw
),
links AS (
  SELECT Id, LinkedEntityId, ContentDocumentId, IsDeleted, SystemModstamp AS raw_stamp, ShareType, Visibility,
    valid, missing, valid AND NOT missing AS usable,
    CASE WHEN valid THEN CAST(floor(ms * 1000) AS BIGINT) END AS us,
    CASE WHEN valid THEN make_timestamp(CAST(floor(ms * 1000) AS BIGINT)) END AS ts
  FROM prep
),
chg AS (SELECT DISTINCT Id, us, ts FROM links WHERE usable AND us > (SELECT us FROM wm)),
top AS (SELECT Id, max(ts) AS superseded_by FROM chg GROUP BY Id)
SELECT c.Id, c.ts AS SystemModstamp, t.superseded_by FROM chg c JOIN top t USING (Id) WHERE c.ts < t.superseded_by
