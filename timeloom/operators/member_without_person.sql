SELECT band_mbid, y_begin, y_end FROM member_rows WHERE person_mbid IS NULL
