-- Centre of every stored loop in bp.
SELECT loop_id, sample, res, level, chr1, (x1 + x2) / 2.0 AS cx, (y1 + y2) / 2.0 AS cy FROM loop_calls
