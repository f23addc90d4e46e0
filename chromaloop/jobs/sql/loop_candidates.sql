-- Candidate pixels: preset threshold and diagonal distance per resolution.
-- NaN is tested through its text form: a pushed-down isnan() filter on a Parquet scan misses NaN rows.
WITH cand AS (
  SELECT s.sample, s.chrom, s.res, s.bin1, s.bin2, s.score, p.eps, p.min_samples
  FROM pixel_scores s JOIN call_presets p ON s.res = p.res
  WHERE s.score::VARCHAR NOT IN ('nan', '-nan') AND s.score >= p.threshold AND s.bin2 - s.bin1 >= p.min_dist
)
SELECT sample, chrom, res, bin1, bin2, score FROM cand
