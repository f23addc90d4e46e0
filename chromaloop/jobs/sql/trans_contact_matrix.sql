-- Inter-chromosomal pixel sums between chromosome pairs ordered by name, at 5, 10 and 25 kb.
WITH kept AS (
  SELECT DISTINCT c.*
  FROM hic_contacts c
  JOIN chrom_sizes s1 ON c.chrom1 = s1.chrom
  JOIN chrom_sizes s2 ON c.chrom2 = s2.chrom
  WHERE c.chrom1 <> c.chrom2 AND c.value IS NOT NULL AND c.value::VARCHAR NOT IN ('nan', '-nan')
    AND c.pos1 >= 0 AND c.pos1 < s1.length AND c.pos2 >= 0 AND c.pos2 < s2.length
),
ordered AS (
  SELECT sample,
         CASE WHEN chrom1 > chrom2 THEN chrom2 ELSE chrom1 END AS chrom1,
         CASE WHEN chrom1 > chrom2 THEN pos2 ELSE pos1 END AS pos1,
         CASE WHEN chrom1 > chrom2 THEN chrom1 ELSE chrom2 END AS chrom2,
         CASE WHEN chrom1 > chrom2 THEN pos1 ELSE pos2 END AS pos2,
         value
  FROM kept
)
SELECT sample, r.res, chrom1, CAST(floor(pos1 / r.res) AS BIGINT) AS bin1,
       chrom2, CAST(floor(pos2 / r.res) AS BIGINT) AS bin2, sum(value) AS value
FROM ordered, (VALUES (5000), (10000), (25000)) r(res)
GROUP BY ALL
