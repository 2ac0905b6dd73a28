SELECT band_mbid, person_mbid, y_begin, y_end FROM member_rows WHERE band_mbid NOT IN (SELECT mbid FROM band_rows)
