SELECT count(*) AS n FROM date_corrections HAVING count(*) > 50
