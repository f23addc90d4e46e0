-- Observed and O/E rows paired on positions, the i-th repeat of a key with the i-th.
WITH dl AS (
  SELECT l.*, regexp_extract_all(l.text, '\S+') AS fields
  FROM dump_lines l WHERE NOT regexp_matches(l.text, '^\s*(#|$)')
),
firsts AS (
  SELECT dump_id, min(line_no) AS first_data_line, arg_min(len(fields), line_no) AS width,
         count(*) AS n_data_lines
  FROM dl GROUP BY dump_id
),
lay AS (
  SELECT f.dump_id,
         CASE WHEN width = 3 THEN 'compact' WHEN width >= 5 THEN 'wide' ELSE 'invalid' END AS layout,
         first_data_line, CAST(coalesce(n_data_lines, 0) AS BIGINT) AS n_data_lines
  FROM dump_files f LEFT JOIN firsts USING (dump_id)
),
toks AS (
  SELECT dl.line_id, dl.dump_id, dl.line_no, dl.text, lay.layout,
         CASE lay.layout WHEN 'compact' THEN fields[1] WHEN 'wide' THEN fields[2] END AS t1,
         CASE lay.layout WHEN 'compact' THEN fields[2] WHEN 'wide' THEN fields[4] END AS t2,
         CASE lay.layout WHEN 'compact' THEN fields[3] WHEN 'wide' THEN fields[5] END AS tv
  FROM dl JOIN lay USING (dump_id)
),
typed AS (
  SELECT *,
         coalesce(regexp_full_match(t1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS num1,
         coalesce(regexp_full_match(t2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS num2,
         CASE WHEN regexp_full_match(tv, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(tv AS DOUBLE)
              WHEN regexp_full_match(lower(tv), '[+-]?nan') THEN 'nan'::DOUBLE
              WHEN regexp_full_match(lower(tv), '\+?inf(inity)?') THEN 'inf'::DOUBLE
              WHEN regexp_full_match(lower(tv), '-inf(inity)?') THEN '-inf'::DOUBLE END AS value
  FROM toks
),
parsed AS (
  SELECT dump_id, line_no,
         CASE WHEN num1 THEN coalesce(TRY_CAST(trunc(TRY_CAST(t1 AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS pos1,
         CASE WHEN num2 THEN coalesce(TRY_CAST(trunc(TRY_CAST(t2 AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS pos2,
         value
  FROM typed
  WHERE layout <> 'invalid' AND value IS NOT NULL AND value::VARCHAR NOT IN ('nan', '-nan')
),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.dump_id, p.pos1, p.pos2 ORDER BY p.line_no) AS k
  FROM parsed p
),
mats AS (
  SELECT o.sample, o.chrom, o.res, o.norm, o.dump_id AS obs_id, e.dump_id AS oe_id
  FROM dump_files o JOIN dump_files e
    ON o.sample = e.sample AND o.chrom = e.chrom AND o.res = e.res AND o.norm = e.norm
   AND o.kind = 'observed' AND e.kind = 'oe'
),
pairs AS (
  SELECT m.sample, m.chrom, m.res, m.norm, a.pos1, a.pos2, a.line_no AS obs_line, b.line_no AS oe_line,
         a.value AS observed, b.value AS oe
  FROM mats m
  JOIN ranked a ON a.dump_id = m.obs_id
  JOIN ranked b ON b.dump_id = m.oe_id AND a.pos1 = b.pos1 AND a.pos2 = b.pos2 AND a.k = b.k
),
mi AS (
  SELECT sample, chrom, res, norm,
         CAST(floor(pos1 / res) AS BIGINT) AS bin1, CAST(floor(pos2 / res) AS BIGINT) AS bin2, observed,
         CASE WHEN oe = 0 THEN 0.0 WHEN isfinite(observed / oe) THEN observed / oe ELSE 0.0 END AS expected
  FROM pairs
),
ext AS (
  SELECT m.sample, m.chrom, m.res, m.norm,
         CAST(coalesce(max(greatest(mi.bin1, mi.bin2)), 0) AS BIGINT) AS max_bin,
         CAST(count(mi.bin1) AS BIGINT) AS n_rows
  FROM mats m LEFT JOIN mi ON m.sample = mi.sample AND m.chrom = mi.chrom AND m.res = mi.res AND m.norm = mi.norm
  GROUP BY m.sample, m.chrom, m.res, m.norm
)
SELECT * FROM pairs
