WITH raw AS (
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
)
SELECT Id, raw_stamp AS SystemModstamp, missing, CASE WHEN missing THEN 'Skipped: ' || concat_ws(' ',
      CASE WHEN Id IS NULL OR Id = '' THEN 'No Id.' END,
      CASE WHEN ContentDocumentId IS NULL OR ContentDocumentId = '' THEN 'No ContentDocumentId.' END,
      CASE WHEN raw_stamp IS NULL THEN 'No SystemModstamp.' END) END AS reason FROM links
