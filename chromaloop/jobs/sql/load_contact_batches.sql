-- The clean contact table: distinct usable rows, columns unchanged.
SELECT DISTINCT c.*
FROM hic_contacts c
JOIN chrom_sizes s1 ON c.chrom1 = s1.chrom
JOIN chrom_sizes s2 ON c.chrom2 = s2.chrom
WHERE c.value IS NOT NULL AND c.value::VARCHAR NOT IN ('nan', '-nan') AND c.value >= 0
  AND c.pos1 >= 0 AND c.pos1 < s1.length AND c.pos2 >= 0 AND c.pos2 < s2.length
