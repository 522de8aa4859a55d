SELECT Id, Title, FileExtension, Id || '_' || replace(trim(regexp_replace(CASE WHEN Title IS NULL OR Title = '' THEN Id ELSE Title END,
    '[^\p{L}\p{N} ._-]', '', 'g')) || CASE WHEN FileExtension IS NULL OR FileExtension = '' THEN '.bin'
    ELSE '.' || FileExtension END, ' ', '_') AS blob_name, 'https://acct.blob.core.windows.net/files/' || Id || '_' || replace(trim(regexp_replace(CASE WHEN Title IS NULL OR Title = '' THEN Id ELSE Title END,
    '[^\p{L}\p{N} ._-]', '', 'g')) || CASE WHEN FileExtension IS NULL OR FileExtension = '' THEN '.bin'
    ELSE '.' || FileExtension END, ' ', '_') AS blob_url
FROM (SELECT DISTINCT Id, Title, FileExtension FROM content_versions WHERE Id <> '')
