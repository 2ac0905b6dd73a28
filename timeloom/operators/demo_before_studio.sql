SELECT count(*) AS bands_with_both,
       count(*) FILTER (WHERE y_demo < y_studio) AS demo_first,
       quantile_cont(y_studio - y_demo, 0.5) FILTER (WHERE y_demo < y_studio) AS median_lead
FROM (SELECT band_mbid,
             min(y) FILTER (WHERE list_contains(secondary, 'Demo')) AS y_demo,
             min(y) FILTER (WHERE len(secondary) = 0) AS y_studio
      FROM single_artist_release_rows GROUP BY band_mbid) AS v
WHERE y_demo IS NOT NULL AND y_studio IS NOT NULL
