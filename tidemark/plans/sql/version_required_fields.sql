SELECT Id, SystemModstamp, missing,
  CASE WHEN missing THEN 'Skipped: ' || concat_ws(' ',
      CASE WHEN VersionDataUrl IS NULL OR VersionDataUrl = '' THEN 'No VersionDataUrl.' END,
      CASE WHEN ContentDocumentId IS NULL OR ContentDocumentId = '' THEN 'No ContentDocumentId.' END,
      CASE WHEN SystemModstamp IS NULL THEN 'No SystemModstamp.' END) END AS reason
FROM (SELECT *, (VersionDataUrl IS NULL OR VersionDataUrl = '' OR ContentDocumentId IS NULL
                 OR ContentDocumentId = '' OR SystemModstamp IS NULL) AS missing FROM content_versions)
