-- uses clinical views
-- 55 density bins of width 0.25 from 2.0 to 15.75; the top edge falls in bin 55.
, vals AS (
    SELECT hba1c_value AS v FROM measure_cms122
    WHERE hba1c_value IS NOT NULL AND hba1c_value BETWEEN 2.0 AND 15.75
), binned AS (
    SELECT least(CAST(floor((v - 2.0) / 0.25) AS INTEGER) + 1, 55) AS bin, count(*) AS n FROM vals GROUP BY 1
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 56))
SELECT b.bin, 2.0 + (b.bin - 1) * 0.25 AS bin_start, 2.0 + b.bin * 0.25 AS bin_end,
       CAST(coalesce(n, 0) AS BIGINT) AS count,
       CASE WHEN (SELECT count(*) FROM vals) > 0
            THEN coalesce(n, 0) / ((SELECT count(*) FROM vals) * 0.25) ELSE 0.0 END AS density
FROM bins b LEFT JOIN binned USING (bin)
ORDER BY b.bin
