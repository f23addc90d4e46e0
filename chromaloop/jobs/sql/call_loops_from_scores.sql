-- One loop per DBSCAN cluster: floor of mean bins, peak score to 5 decimals.
WITH RECURSIVE cand AS (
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
),
core_edge AS (
  SELECT n.sample, n.chrom, n.res,
         n.bin1 * 4294967296 + n.bin2 AS src, n.nb1 * 4294967296 + n.nb2 AS dst
  FROM near n
  JOIN dens a ON a.sample = n.sample AND a.chrom = n.chrom AND a.res = n.res
              AND a.bin1 = n.bin1 AND a.bin2 = n.bin2 AND a.is_core
  JOIN dens b ON b.sample = n.sample AND b.chrom = n.chrom AND b.res = n.res
              AND b.bin1 = n.nb1 AND b.bin2 = n.nb2 AND b.is_core
),
reach(sample, chrom, res, src, dst) AS (
  SELECT sample, chrom, res, src, dst FROM core_edge
  UNION
  SELECT r.sample, r.chrom, r.res, r.src, e.dst
  FROM reach r JOIN core_edge e
    ON r.sample = e.sample AND r.chrom = e.chrom AND r.res = e.res AND r.dst = e.src
),
core_label AS (
  SELECT sample, chrom, res, src AS id, min(dst) AS label FROM reach GROUP BY ALL
),
border AS (
  SELECT n.sample, n.chrom, n.res, n.bin1 * 4294967296 + n.bin2 AS id, min(l.label) AS label
  FROM near n
  JOIN dens a ON a.sample = n.sample AND a.chrom = n.chrom AND a.res = n.res
              AND a.bin1 = n.bin1 AND a.bin2 = n.bin2 AND NOT a.is_core
  JOIN core_label l ON l.sample = n.sample AND l.chrom = n.chrom AND l.res = n.res
                   AND l.id = n.nb1 * 4294967296 + n.nb2
  GROUP BY ALL
),
clustered AS (
  SELECT d.*, coalesce(c.label, b.label) AS cluster
  FROM dens d
  LEFT JOIN core_label c ON c.sample = d.sample AND c.chrom = d.chrom AND c.res = d.res
                        AND c.id = d.bin1 * 4294967296 + d.bin2
  LEFT JOIN border b ON b.sample = d.sample AND b.chrom = d.chrom AND b.res = d.res
                    AND b.id = d.bin1 * 4294967296 + d.bin2
),
loops AS (
  SELECT sample, chrom AS chr1, bx * res AS x1, bx * res + res AS x2, chrom AS chr2,
         byy * res AS y1, byy * res + res AS y2, '.' AS name,
         round_even(peak, 5) AS score, '0,0,0' AS color, res
  FROM (
    SELECT sample, chrom, res, cluster,
           CAST(floor(sum(bin1 * multiplicity) / sum(multiplicity)) AS BIGINT) AS bx,
           CAST(floor(sum(bin2 * multiplicity) / sum(multiplicity)) AS BIGINT) AS byy,
           max(peak) AS peak
    FROM clustered WHERE cluster IS NOT NULL GROUP BY ALL
  )
)
SELECT * FROM loops
