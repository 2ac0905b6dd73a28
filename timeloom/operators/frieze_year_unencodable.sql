SELECT i FROM frieze_rows
WHERE y0 IS NULL OR y1 IS NULL OR y0 < 0 OR y0 > 32767 OR y1 < 0 OR y1 > 32767 OR y1 < y0
