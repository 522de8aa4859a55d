WITH wm AS (
  SELECT coalesce(
    (SELECT max(epoch_us(LastSystemModstamp)) FROM sync_state WHERE StateName = 'ContentVersionSync'),
    epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS us
),
readv AS (
  SELECT *, Id || '_' || replace(trim(regexp_replace(CASE WHEN Title IS NULL OR Title = '' THEN Id ELSE Title END,
    '[^\p{L}\p{N} ._-]', '', 'g')) || CASE WHEN FileExtension IS NULL OR FileExtension = '' THEN '.bin'
    ELSE '.' || FileExtension END, ' ', '_') AS blob_name, 'https://acct.blob.core.windows.net/files/' || Id || '_' || replace(trim(regexp_replace(CASE WHEN Title IS NULL OR Title = '' THEN Id ELSE Title END,
    '[^\p{L}\p{N} ._-]', '', 'g')) || CASE WHEN FileExtension IS NULL OR FileExtension = '' THEN '.bin'
    ELSE '.' || FileExtension END, ' ', '_') AS blob_url,
    (VersionDataUrl IS NULL OR VersionDataUrl = '' OR ContentDocumentId IS NULL OR ContentDocumentId = ''
     OR SystemModstamp IS NULL) AS missing
  FROM content_versions
  WHERE SystemModstamp > (SELECT us // 1000 FROM wm) OR SystemModstamp IS NULL
),
fetched AS (
  SELECT r.*, p.HttpStatus, CASE WHEN p.HttpStatus = 200 THEN coalesce(p.Content, ''::BLOB) END AS Content,
    CASE WHEN p.HttpStatus IS NULL THEN 'Download failed: no response from ' || r.VersionDataUrl
         WHEN p.HttpStatus <> 200 THEN 'Download failed: HTTP ' || CAST(p.HttpStatus AS VARCHAR) || ' from ' || r.VersionDataUrl
    END AS DownloadError
  FROM readv r LEFT JOIN version_payloads p ON r.VersionDataUrl = p.VersionDataUrl
  WHERE NOT r.missing
),
stored AS (SELECT * FROM fetched WHERE DownloadError IS NULL),
tgt AS (
  SELECT Id, ContentDocumentId FROM content_versions
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC NULLS LAST) = 1
),
batched AS (
  SELECT *, row_number() OVER (ORDER BY SystemModstamp, Id) AS ordinal FROM stored
),
b2 AS (
  SELECT *, CAST((ordinal - 1) // 50 + 1 AS INTEGER) AS batch_id,
    (CAST((ordinal - 1) // 50 + 1 AS INTEGER) = CAST(((SELECT count(*) FROM stored) + 49) // 50 AS INTEGER)
     AND (SELECT count(*) FROM stored) % 50 <> 0) AS is_final
  FROM batched
),
outcomes AS (
  SELECT Id, SystemModstamp, blob_url AS AzureBlobUrl, CAST(NULL AS VARCHAR) AS DownloadError,
    CASE WHEN is_final THEN 'Success (Batched - Final)' ELSE 'Success (Batched)' END AS SqlUpdateStatus,
    batch_id,
    strftime(make_timestamp(max(SystemModstamp) OVER (PARTITION BY batch_id) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ')
      AS LastSystemModstampInBatch
  FROM b2
  UNION ALL
  SELECT Id, SystemModstamp, NULL, DownloadError, 'Not Attempted (Download Failed)', NULL, NULL
  FROM fetched WHERE DownloadError IS NOT NULL
  UNION ALL
  SELECT Id, SystemModstamp, NULL,
    'Skipped: ' || concat_ws(' ',
      CASE WHEN VersionDataUrl IS NULL OR VersionDataUrl = '' THEN 'No VersionDataUrl.' END,
      CASE WHEN ContentDocumentId IS NULL OR ContentDocumentId = '' THEN 'No ContentDocumentId.' END,
      CASE WHEN SystemModstamp IS NULL THEN 'No SystemModstamp.' END),
    'Not Attempted (Missing Data)', NULL, NULL
  FROM readv WHERE missing
)
SELECT * FROM outcomes
