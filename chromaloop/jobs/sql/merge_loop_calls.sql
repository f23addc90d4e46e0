-- Stored loop files merged per sample, level by level, finest first (tolerance 20000 bp).
WITH RECURSIVE ranked AS (
  SELECT *, loop_id AS lid, sample AS grp, CAST(20000 AS BIGINT) AS tol,
         dense_rank() OVER (PARTITION BY sample ORDER BY level) AS lvl
  FROM loop_calls
),
kept(it, lid) AS (
  SELECT 1, lid FROM ranked WHERE lvl = 1
  UNION ALL
  SELECT s.it + 1, s.lid FROM (
    SELECT k.it, k.lid FROM kept k
    UNION ALL
    SELECT k0.it, c.lid
    FROM ranked c, (SELECT DISTINCT it FROM kept) k0
    WHERE c.lvl = k0.it + 1
      AND NOT EXISTS (
        SELECT 1 FROM kept k2 JOIN ranked a ON a.lid = k2.lid
        WHERE a.grp = c.grp AND a.chr1 = c.chr1 AND a.chr2 = c.chr2
          AND (a.x1 + a.x2 - c.x1 - c.x2) * (a.x1 + a.x2 - c.x1 - c.x2)
            + (a.y1 + a.y2 - c.y1 - c.y2) * (a.y1 + a.y2 - c.y1 - c.y2)
              < 4 * c.tol * c.tol
      )
  ) s
  WHERE s.it < (SELECT max(lvl) FROM ranked)
),
final AS (SELECT lid FROM kept WHERE it = (SELECT max(it) FROM kept))
SELECT loop_id, sample, chr1, x1, x2, chr2, y1, y2, name, score, color, res AS source_res
FROM ranked JOIN final USING (lid)
