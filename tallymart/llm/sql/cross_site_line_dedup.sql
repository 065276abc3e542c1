WITH lines AS (
  SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
  FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core,
         core != '' AND count(DISTINCT source) OVER (PARTITION BY core) >= 10 AS goes
  FROM lines
), cleaned AS (
  SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
         count(*) FILTER (goes) AS lines_removed
  FROM judged GROUP BY doc_id
)
SELECT doc_id, source, c.text, length(c.text) AS n_chars, coalesce(lines_removed, 0) AS lines_removed
FROM documents LEFT JOIN cleaned c USING (doc_id)
