WITH rows_ AS (SELECT * FROM contact_export WHERE Id IS NOT NULL AND Id <> ''),
dups AS (SELECT Id, count(*) AS copies FROM rows_ GROUP BY Id HAVING count(*) >= 2),
variants AS (SELECT Id, count(*) AS variants FROM (SELECT DISTINCT * FROM rows_ WHERE Id IN (SELECT Id FROM dups)) GROUP BY Id)
SELECT d.Id, d.copies, v.variants, d.Id IN (SELECT Id FROM contacts) AS in_target
FROM dups d JOIN variants v USING (Id)
