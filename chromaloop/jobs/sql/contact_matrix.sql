-- Upper-triangular intra-chromosomal pixel sums at 5, 10 and 25 kb.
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
)
SELECT * FROM matrix
