SELECT SystemModstamp, rounded, CAST(rounded - SystemModstamp AS INTEGER) AS shift FROM (
  SELECT SystemModstamp,
    SystemModstamp - SystemModstamp % 1000 + ((SystemModstamp % 1000 * 3 + 5) // 10 * 10 + 1) // 3 AS rounded
  FROM (SELECT DISTINCT SystemModstamp FROM content_versions WHERE SystemModstamp IS NOT NULL))
