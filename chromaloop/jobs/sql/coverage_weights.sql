-- VC (row sum, diagonal once) and VC_SQRT (its square root, NaN when negative) per bin.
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
rs AS (
  SELECT sample, chrom, res, b AS bin, sum(value) AS rowsum
  FROM (SELECT sample, chrom, res, bin1 AS b, value FROM matrix
        UNION ALL SELECT sample, chrom, res, bin2, value FROM matrix WHERE bin2 <> bin1)
  GROUP BY ALL
)
SELECT sample, chrom, res, 'VC' AS norm, bin, rowsum AS weight FROM rs
UNION ALL
SELECT sample, chrom, res, 'VC_SQRT', bin, CASE WHEN rowsum < 0 THEN 'nan'::DOUBLE ELSE sqrt(rowsum) END FROM rs
