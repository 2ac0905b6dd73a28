SELECT count(*) FILTER (WHERE begin_illegible) AS begin_illegible,
       count(*) FILTER (WHERE end_illegible) AS end_illegible,
       count(*) FILTER (WHERE begin_future) AS begin_future,
       count(*) FILTER (WHERE end_future) AS end_future,
       count(*) FILTER (WHERE begin_below_min_year) AS begin_below_min_year,
       count(*) FILTER (WHERE end_below_min_year) AS end_below_min_year,
       count(*) FILTER (WHERE end_before_begin) AS end_before_begin
FROM dated_artists
