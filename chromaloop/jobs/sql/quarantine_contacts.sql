-- Rejected contact rows, each with the first reason that applies; copies beyond the first are repeats.
WITH numbered AS (
  SELECT c.*, s1.length AS len1, s2.length AS len2,
         row_number() OVER (PARTITION BY c.sample, c.chrom1, c.pos1, c.chrom2, c.pos2, c.value,
                                         c.batch_id, c.loaded_at) AS copy_no
  FROM hic_contacts c
  LEFT JOIN chrom_sizes s1 ON c.chrom1 = s1.chrom
  LEFT JOIN chrom_sizes s2 ON c.chrom2 = s2.chrom
),
reasoned AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN value::VARCHAR IN ('nan', '-nan') THEN 'nan_value'
              WHEN len1 IS NULL OR len2 IS NULL THEN 'unknown_chrom'
              WHEN pos1 < 0 OR pos1 >= len1 OR pos2 < 0 OR pos2 >= len2 THEN 'out_of_range'
              WHEN copy_no > 1 THEN 'repeat'
              WHEN value < 0 THEN 'negative_value' END AS reason
  FROM numbered
)
SELECT sample, chrom1, pos1, chrom2, pos2, value, batch_id, loaded_at, reason
FROM reasoned WHERE reason IS NOT NULL
