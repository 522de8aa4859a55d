WITH asked(StateName) AS (VALUES ('ContentVersionSync'), ('ContentDocumentLinkSync'), ('LegacyNoteSync'), ('ContactSync')),
stored AS (SELECT StateName, max(LastSystemModstamp) AS s FROM sync_state GROUP BY StateName)
SELECT a.StateName, coalesce(s.s, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS watermark, s.s IS NOT NULL AS from_state,
  strftime(make_timestamp(epoch_us(coalesce(s.s, TIMESTAMPTZ '2024-01-01 00:00:00+00'))), '%Y-%m-%dT%H:%M:%S.%gZ') AS watermark_text
FROM asked a LEFT JOIN stored s USING (StateName)
