-- The Kolmogorov-Smirnov test of each subject in samples(subject, is_current, value).
WITH shares AS (
  SELECT *,
    count(value) FILTER (NOT is_current) OVER up_to / nullif(count(value) FILTER (NOT is_current) OVER whole, 0)
      - count(value) FILTER (is_current) OVER up_to / nullif(count(value) FILTER (is_current) OVER whole, 0) AS gap
  FROM samples
  WINDOW whole AS (PARTITION BY subject), up_to AS (PARTITION BY subject ORDER BY round(value, 8))
)
SELECT subject, count(value) FILTER (NOT is_current) AS n_baseline, count(value) FILTER (is_current) AS n_current,
  max(abs(gap)) AS ks_statistic,
  1.358 * sqrt((n_baseline + n_current) / nullif(n_baseline * n_current, 0)) AS critical_value,
  coalesce(ks_statistic > critical_value, false) AS drifted
FROM shares
GROUP BY subject
