WITH wm AS (
  SELECT coalesce(
    (SELECT max(epoch_us(LastSystemModstamp)) FROM sync_state WHERE StateName = 'ContentVersionSync'),
    epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00')) AS us
)
SELECT row_number() OVER (ORDER BY SystemModstamp, Id) AS ordinal, Id, SystemModstamp
FROM content_versions WHERE SystemModstamp > (SELECT us // 1000 FROM wm)
