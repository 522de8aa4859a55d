SELECT DISTINCT SystemModstamp, strftime(make_timestamp(SystemModstamp * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_text
FROM content_versions WHERE SystemModstamp IS NOT NULL
