SELECT mbid, field, count(*) AS n FROM date_corrections GROUP BY mbid, field HAVING count(*) > 1
