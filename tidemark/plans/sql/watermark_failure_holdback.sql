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
fail AS (SELECT min(SystemModstamp) AS f FROM fetched WHERE DownloadError IS NOT NULL),
cand AS (SELECT * FROM stored WHERE (SELECT f FROM fail) IS NULL OR SystemModstamp < (SELECT f FROM fail)),
best AS (SELECT max(SystemModstamp) AS m FROM cand),
moved AS (SELECT coalesce((SELECT m FROM best) * 1000 > (SELECT us FROM wm), false) AS yes)
SELECT 'ContentVersionSync' AS StateName,
  make_timestamp((SELECT us FROM wm)) AS old_stamp,
  make_timestamp((SELECT f FROM fail) * 1000) AS earliest_failure,
  CASE WHEN (SELECT yes FROM moved) THEN make_timestamp((SELECT m FROM best) * 1000)
       ELSE make_timestamp((SELECT us FROM wm)) END AS new_stamp,
  CASE WHEN (SELECT yes FROM moved) THEN (SELECT min(Id) FROM cand WHERE SystemModstamp = (SELECT m FROM best))
       ELSE (SELECT max(LastRecordId) FROM sync_state WHERE StateName = 'ContentVersionSync') END AS new_record_id
