SELECT CAST(n AS INTEGER) AS chunk, printf('document_links_chunk_%03d.csv', n) AS chunk_file
FROM range(1, (SELECT (count(*) + 99) // 100 FROM document_links) + 1) t(n)
