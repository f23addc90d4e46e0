-- Points within the radius of each distinct candidate pixel and its core flag.
WITH cand AS (
  SELECT s.sample, s.chrom, s.res, s.bin1, s.bin2, s.score, p.eps, p.min_samples
  FROM pixel_scores s JOIN call_presets p ON s.res = p.res
  WHERE s.score::VARCHAR NOT IN ('nan', '-nan') AND s.score >= p.threshold AND s.bin2 - s.bin1 >= p.min_dist
),
px AS (
  SELECT sample, chrom, res, bin1, bin2, eps, min_samples,
         count(*) AS multiplicity, max(score) AS peak
  FROM cand GROUP BY ALL
),
near AS (
  SELECT a.sample, a.chrom, a.res, a.bin1, a.bin2, b.bin1 AS nb1, b.bin2 AS nb2, b.multiplicity AS nm
  FROM px a JOIN px b
    ON a.sample = b.sample AND a.chrom = b.chrom AND a.res = b.res
   AND (a.bin1 - b.bin1) * (a.bin1 - b.bin1) + (a.bin2 - b.bin2) * (a.bin2 - b.bin2) <= a.eps * a.eps
),
dens AS (
  SELECT p.sample, p.chrom, p.res, p.bin1, p.bin2, p.multiplicity, p.peak,
         CAST(sum(n.nm) AS BIGINT) AS n_neighbours, sum(n.nm) >= p.min_samples AS is_core
  FROM px p JOIN near n USING (sample, chrom, res, bin1, bin2)
  GROUP BY p.sample, p.chrom, p.res, p.bin1, p.bin2, p.multiplicity, p.peak, p.min_samples
)
SELECT sample, chrom, res, bin1, bin2, multiplicity, n_neighbours, is_core FROM dens
