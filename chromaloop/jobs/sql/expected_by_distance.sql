-- Mean of every diagonal, absent pixels counted as zero.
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
nb AS (
  SELECT sample, chrom, res, max(greatest(bin1, bin2)) + 1 AS n_bins FROM matrix GROUP BY ALL
),
ed AS (
  SELECT d.sample, d.chrom, d.res, d.distance, d.s / (nb.n_bins - d.distance) AS expected
  FROM (SELECT sample, chrom, res, bin2 - bin1 AS distance, sum(value) AS s FROM matrix GROUP BY ALL) d
  JOIN nb USING (sample, chrom, res)
),
px AS (
  SELECT m.*, ed.expected AS expected_d
  FROM matrix m JOIN ed ON m.sample = ed.sample AND m.chrom = ed.chrom AND m.res = ed.res
                       AND m.bin2 - m.bin1 = ed.distance
)
SELECT sample, chrom, res, distance, expected FROM ed
