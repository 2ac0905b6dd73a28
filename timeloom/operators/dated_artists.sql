-- dated_artists: corrected artists with strict years b, e, declared years and the seven anomaly flags.
SELECT *,
       CASE WHEN b BETWEEN 1850 AND 2026 THEN b END AS y0_declared,
       CASE WHEN e BETWEEN 1850 AND 2026 AND (b IS NULL OR e >= b) THEN e END AS y_end_declared,
       ("begin" IS NOT NULL AND b IS NULL) AS begin_illegible,
       ("end" IS NOT NULL AND e IS NULL) AS end_illegible,
       coalesce(b > 2026, false) AS begin_future,
       coalesce(e > 2026, false) AS end_future,
       coalesce(b < 1850, false) AS begin_below_min_year,
       coalesce(e < 1850, false) AS end_below_min_year,
       coalesce(e <= 2026 AND e < b, false) AS end_before_begin
FROM (SELECT *,
             CASE WHEN regexp_matches("begin", '^[0-9]{4}') THEN CAST(substr("begin", 1, 4) AS INTEGER) END AS b,
             CASE WHEN regexp_matches("end", '^[0-9]{4}') THEN CAST(substr("end", 1, 4) AS INTEGER) END AS e
      FROM corrected_artists) AS v
