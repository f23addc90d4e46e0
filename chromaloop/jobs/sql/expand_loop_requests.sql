-- Valid requests expanded to chromosome and distinct resolution, preset attached.
WITH ex_res AS (SELECT request_id, unnest(resolutions) AS res FROM loop_requests),
unk AS (
  SELECT e.request_id, list_sort(list_distinct(list(e.res))) AS unknown_res
  FROM ex_res e LEFT JOIN call_presets p ON e.res = p.res
  WHERE p.res IS NULL AND e.res IS NOT NULL
  GROUP BY e.request_id
),
validated AS (
  SELECT r.request_id,
         coalesce(r.norm IN ('KR', 'SCALE', 'VC', 'VC_SQRT', 'GW_SCALE', 'INTER_SCALE'), false) AS norm_ok,
         coalesce(u.unknown_res, CAST([] AS INTEGER[])) AS unknown_res
  FROM loop_requests r LEFT JOIN unk u USING (request_id)
),
valid AS (SELECT request_id, norm_ok, unknown_res, norm_ok AND len(unknown_res) = 0 AS valid FROM validated),
req_units AS (
  SELECT r.request_id, r.sample, r.chrom, r.resolutions, r.norm, r.model, r.tolerance
  FROM loop_requests r JOIN valid v USING (request_id) WHERE v.valid AND r.chrom IS NOT NULL
  UNION ALL
  SELECT r.request_id, r.sample, s.chrom, r.resolutions, r.norm, r.model, r.tolerance
  FROM loop_requests r JOIN valid v USING (request_id), chrom_sizes s WHERE v.valid AND r.chrom IS NULL
),
ex_units AS (
  SELECT request_id, sample, chrom, unnest(list_distinct(resolutions)) AS res, norm, model,
         CAST(coalesce(tolerance, 20000) AS BIGINT) AS tolerance
  FROM req_units
),
units AS (
  SELECT u.request_id, u.sample, u.chrom, u.res, u.norm, u.model, u.tolerance,
         p.threshold, p.min_dist, p.eps, p.min_samples
  FROM ex_units u JOIN call_presets p ON u.res = p.res
)
SELECT * FROM units
