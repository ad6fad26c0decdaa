-- Narration parts of every data line, split on '/' exactly as stored.
SELECT source_path, line_no,
       string_split(narration, '/')[1] AS txns_id, string_split(narration, '/')[2] AS rrn_num,
       string_split(narration, '/')[3] AS mobile_num, string_split(narration, '/')[4] AS aggent_id,
       CAST(coalesce(len(string_split(narration, '/')), 0) AS INTEGER) AS part_count
FROM statement_lines WHERE line_no <> 1
