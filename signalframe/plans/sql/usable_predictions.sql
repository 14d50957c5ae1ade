-- The distinct predictions that have a probability and a reported outcome.
-- Parquet statistics leave NaN out, so DuckDB may skip the range test; isfinite is not skipped.
SELECT DISTINCT *, ((score >= 0.5)::INT = outcome)::INT AS hit
FROM prediction_log
WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND outcome IN (0, 1)
