WITH tgt AS (
  SELECT Id, ContentDocumentId FROM content_versions
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC NULLS LAST) = 1
),
src AS (
  SELECT c.* FROM content_versions c
  WHERE c.SystemModstamp IS NOT NULL AND c.ContentDocumentId <> ''
    AND c.VersionDataUrl IN (SELECT VersionDataUrl FROM version_payloads WHERE HttpStatus = 200)
),
win AS (
  SELECT ContentDocumentId, 'https://acct.blob.core.windows.net/files/' || arg_max(Id, struct_pack(s := SystemModstamp, i := Id)) AS url
  FROM src GROUP BY ContentDocumentId
)
SELECT t.Id, t.ContentDocumentId, w.url AS AzureBlobUrl,
  CASE WHEN w.ContentDocumentId IS NULL THEN 'keep' ELSE 'update' END AS action
FROM tgt t LEFT JOIN win w ON t.ContentDocumentId = w.ContentDocumentId
