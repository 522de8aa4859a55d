SELECT ContentDocumentId, arg_max(Id, struct_pack(s := SystemModstamp, i := Id)) AS Id,
  max(SystemModstamp) AS SystemModstamp, count(DISTINCT Id) AS versions
FROM content_versions WHERE SystemModstamp IS NOT NULL AND ContentDocumentId <> ''
GROUP BY ContentDocumentId
