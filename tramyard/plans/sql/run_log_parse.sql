WITH logs AS (
    SELECT DISTINCT load_id, source_id,
           string_split(regexp_replace(log_text, '\n\z', ''), chr(10)) AS lines
    FROM run_logs
), numbered AS (
    SELECT *, count(*) FILTER (regexp_matches(line, '^\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d - [A-Z]+:'))
                  OVER (PARTITION BY load_id ORDER BY line_no) - 1 AS record_pos
    FROM (SELECT load_id, source_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM logs)
), records AS (
    SELECT load_id, record_pos, source_id, string_agg(line, chr(10) ORDER BY line_no) AS record
    FROM numbered WHERE record_pos >= 0 GROUP BY 1, 2, 3
)
SELECT load_id, record_pos::INTEGER AS record_pos, source_id,
       try_strptime(record[:19], '%d/%m/%Y %H:%M:%S') AS logged_at,
       split_part(record[23:], ':', 1) AS log_level, record[24 + length(log_level):] AS message
FROM records
