SELECT v.Id, v.VersionDataUrl, v.ContentSize, octet_length(p.Content)::BIGINT AS stored_bytes,
       octet_length(p.Content)::BIGINT - v.ContentSize AS difference
FROM (SELECT DISTINCT Id, VersionDataUrl, ContentSize FROM content_versions
      QUALIFY rank() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC NULLS LAST) = 1) v
JOIN version_payloads p ON p.VersionDataUrl = v.VersionDataUrl AND p.HttpStatus = 200 AND p.Content IS NOT NULL
WHERE v.ContentSize IS DISTINCT FROM octet_length(p.Content)
