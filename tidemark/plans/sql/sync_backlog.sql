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
),
lw AS (SELECT coalesce((SELECT max(epoch_us(LastSystemModstamp)) FROM sync_state WHERE StateName = 'ContentDocumentLinkSync'),
                       epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS us),
vw AS (SELECT coalesce((SELECT max(epoch_us(LastSystemModstamp)) FROM sync_state WHERE StateName = 'ContentVersionSync'),
                       epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS us),
pending AS (
  SELECT 'ContentDocumentLinkSync' AS StateName, Id, us FROM links WHERE valid AND us > (SELECT us FROM lw)
  UNION ALL
  SELECT 'ContentVersionSync', Id, SystemModstamp * 1000 FROM content_versions WHERE SystemModstamp > (SELECT us // 1000 FROM vw)
),
feeds(StateName, w) AS (SELECT 'ContentDocumentLinkSync', (SELECT us FROM lw) UNION ALL SELECT 'ContentVersionSync', (SELECT us FROM vw))
SELECT f.StateName, make_timestamp(f.w) AS watermark, coalesce(p.n, 0) AS pending_rows, coalesce(p.ids, 0) AS pending_ids,
  make_timestamp(p.lo) AS oldest_pending, make_timestamp(p.hi) AS newest_pending
FROM feeds f LEFT JOIN (
  SELECT StateName, count(*) AS n, count(DISTINCT Id) AS ids, min(us) AS lo, max(us) AS hi FROM pending GROUP BY StateName
) p USING (StateName)
