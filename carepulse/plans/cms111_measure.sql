-- uses clinical views
-- Admitted ED visits with overall and per-facility exact median ED time.
SELECT v.*, DATE '2024-01-01' AS measurement_period_start, DATE '2024-12-31' AS measurement_period_end,
       CAST((SELECT quantile_cont(ed_time_minutes, 0.5) FROM admitted_visits) AS DOUBLE)
           AS median_ed_time_minutes_overall,
       CAST(m.med AS DOUBLE) AS median_ed_time_minutes_by_facility
FROM admitted_visits v
LEFT JOIN (SELECT service_provider_id, quantile_cont(ed_time_minutes, 0.5) AS med
           FROM admitted_visits GROUP BY service_provider_id) m
  ON v.service_provider_id IS NOT DISTINCT FROM m.service_provider_id
