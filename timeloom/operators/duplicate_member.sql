SELECT band_mbid, person_mbid, y_begin, y_end, count(*) AS n FROM member_rows
GROUP BY band_mbid, person_mbid, y_begin, y_end HAVING count(*) > 1
