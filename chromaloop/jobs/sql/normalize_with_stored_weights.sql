-- Matrices divided by each stored weight vector, rescaled to keep the total of the kept pixels.
WITH kept AS (
  SELECT DISTINCT c.*
  FROM hic_contacts c JOIN chrom_sizes s ON c.chrom1 = s.chrom
  WHERE c.chrom1 = c.chrom2 AND c.value IS NOT NULL AND c.value::VARCHAR NOT IN ('nan', '-nan')
    AND c.pos1 >= 0 AND c.pos1 < s.length AND c.pos2 >= 0 AND c.pos2 < s.length
),
matrix AS (
  SELECT sample, chrom1 AS chrom, r.res,
         CAST(floor(least(pos1, pos2) / r.res) AS BIGINT) AS bin1,
         CAST(floor(greatest(pos1, pos2) / r.res) AS BIGINT) AS bin2,
         sum(value) AS value
  FROM kept, (VALUES (5000), (10000), (25000)) r(res)
  GROUP BY ALL
),
w AS (
  SELECT DISTINCT sample, chrom, res, norm, bin, weight FROM bin_weights
  WHERE weight::VARCHAR NOT IN ('nan', '-nan') AND weight > 0
),
sc AS (
  SELECT m.sample, m.chrom, m.res, w1.norm, m.bin1, m.bin2, m.value, m.value / (w1.weight * w2.weight) AS n
  FROM matrix m
  JOIN w w1 ON m.sample = w1.sample AND m.chrom = w1.chrom AND m.res = w1.res AND m.bin1 = w1.bin
  JOIN w w2 ON m.sample = w2.sample AND m.chrom = w2.chrom AND m.res = w2.res AND w2.norm = w1.norm AND m.bin2 = w2.bin
),
tot AS (SELECT sample, chrom, res, norm, sum(value) AS t, sum(n) AS nn FROM sc GROUP BY ALL)
SELECT sample, chrom, res, norm, bin1, bin2, CASE WHEN nn = 0 THEN n ELSE n * t / nn END AS value_norm
FROM sc JOIN tot USING (sample, chrom, res, norm)
