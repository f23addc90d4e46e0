-- Layout of every dump file from its first data line.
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
)
SELECT dump_id, layout, first_data_line, n_data_lines FROM lay
