-- Box-mean tile scores in closed form: the mean over the windows covering a pixel of the
-- in-window 3x3 sums / 9 weights each neighbour by the number of windows it shares with the pixel.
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
),
mi AS (
  SELECT sample, chrom, res, bin1, bin2, value AS observed,
         CASE WHEN isfinite(rec) THEN rec ELSE 0.0 END AS expected
  FROM (
    SELECT *, CASE WHEN ratio IS NULL OR ratio = 0 THEN NULL ELSE value / ratio END AS rec
    FROM (SELECT *, CASE WHEN expected_d = 0 THEN NULL ELSE value / expected_d END AS ratio FROM px)
  )
),
rat AS (
  SELECT sample, chrom, res, bin1, bin2,
         CASE WHEN expected + 5 = 0 THEN NULL ELSE (observed + 5) / (expected + 5) END AS ratio
  FROM mi
),
cells AS (
  SELECT sample, chrom, res, bin1 AS i, bin2 AS j, coalesce(ratio, 0) AS v FROM rat
  UNION ALL
  SELECT sample, chrom, res, bin2, bin1, coalesce(ratio, 0) FROM rat WHERE bin1 <> bin2
),
nbr AS (
  SELECT t.sample, t.chrom, t.res, t.bin1, t.bin2, c.v,
         greatest(0, least(floor(t.bin1 / 64), floor(c.i / 64))
                     - greatest(0, floor((t.bin1 - 64) / 64), floor((c.i - 64) / 64)) + 1)
       * greatest(0, least(floor(t.bin2 / 64), floor(c.j / 64))
                     - greatest(0, floor((t.bin2 - 64) / 64), floor((c.j - 64) / 64)) + 1) AS shared
  FROM cells c, (VALUES (-1), (0), (1)) a(di), (VALUES (-1), (0), (1)) b(dj), rat t
  WHERE t.sample = c.sample AND t.chrom = c.chrom AND t.res = c.res
    AND t.bin1 = c.i + a.di AND t.bin2 = c.j + b.dj
)
SELECT sample, chrom, res, bin1, bin2,
       sum(v * shared) / (9 * (floor(bin1 / 64) - greatest(0, floor((bin1 - 64) / 64)) + 1)
                            * (floor(bin2 / 64) - greatest(0, floor((bin2 - 64) / 64)) + 1)) AS score
FROM nbr GROUP BY sample, chrom, res, bin1, bin2
