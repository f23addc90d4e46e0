-- Normalisation name check and resolutions without a preset, per request.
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
valid AS (SELECT request_id, norm_ok, unknown_res, norm_ok AND len(unknown_res) = 0 AS valid FROM validated)
SELECT * FROM valid
