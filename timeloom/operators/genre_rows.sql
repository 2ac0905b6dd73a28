-- genre_rows: the published genres table with the density eligibility flag (limit 50.0, minimum 200).
SELECT v.genre_mbid, v.name, v.n_bands, r.n_candidate_credits, r.multi_artist_drop_pct,
       NOT coalesce(r.multi_artist_drop_pct >= 50.0 AND r.n_candidate_credits >= 200, false) AS density_eligible
FROM genre_vocabulary_rows AS v
JOIN genre_reliability_rows AS r ON r.genre_mbid IS NOT DISTINCT FROM v.genre_mbid
