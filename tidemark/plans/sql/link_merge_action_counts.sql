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
tgt AS (
  SELECT * FROM links WHERE usable AND us <= (SELECT us FROM wm)
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY us DESC) = 1
),
chg AS (
  SELECT * FROM links WHERE usable AND us > (SELECT us FROM wm)
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY us DESC) = 1
),
joined AS (
  SELECT t.Id AS t_id, c.Id AS c_id,
    t.LinkedEntityId AS t_le, c.LinkedEntityId AS c_le,
    t.ContentDocumentId AS t_doc, c.ContentDocumentId AS c_doc,
    t.IsDeleted AS t_del, c.IsDeleted AS c_del,
    t.ts AS t_ts, c.ts AS c_ts, t.ShareType AS t_st, c.ShareType AS c_st,
    t.Visibility AS t_vis, c.Visibility AS c_vis,
    (t.Id IS NULL OR (c.Id IS NOT NULL AND t.us < c.us)) AS take
  FROM tgt t FULL OUTER JOIN chg c ON t.Id = c.Id
),
merged AS (
  SELECT coalesce(t_id, c_id) AS Id,
    CASE WHEN take THEN c_le ELSE t_le END AS LinkedEntityId,
    CASE WHEN take THEN c_doc ELSE t_doc END AS ContentDocumentId,
    CASE WHEN take THEN c_del ELSE t_del END AS IsDeleted,
    CASE WHEN take THEN c_ts ELSE t_ts END AS SystemModstamp,
    CASE WHEN take THEN c_st ELSE t_st END AS ShareType,
    CASE WHEN take THEN c_vis ELSE t_vis END AS Visibility,
    CASE WHEN t_id IS NULL THEN 'insert' WHEN take THEN 'update' ELSE 'keep' END AS action
  FROM joined
)
SELECT action, count(*) AS rows FROM merged GROUP BY action
