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
readrows AS (
  SELECT * FROM links WHERE NOT valid OR us > (SELECT us FROM wm)
),
elig AS (
  SELECT *, row_number() OVER (ORDER BY us, Id) AS ordinal FROM readrows WHERE usable
),
batched AS (
  SELECT *, CAST((ordinal - 1) // 50 + 1 AS INTEGER) AS batch_id,
    (CAST((ordinal - 1) // 50 + 1 AS INTEGER) = CAST(((SELECT count(*) FROM elig) + 49) // 50 AS INTEGER)
     AND (SELECT count(*) FROM elig) % 50 <> 0) AS is_final
  FROM elig
)
SELECT batch_id, count(*) AS rows, max(ts) AS max_stamp, arg_min(Id, struct_pack(neg := -us, id := Id)) AS last_id,
  strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS max_stamp_text, bool_or(is_final) AS is_final
FROM batched GROUP BY batch_id
