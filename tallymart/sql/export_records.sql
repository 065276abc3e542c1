-- Every record of the archived CSV exports, typed, with the reason to refuse it if there is one.
WITH split AS (
  SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
         regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS closed,
         [CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
          FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
  FROM export_lines
), bound AS (
  SELECT r.file_name, r.line_no, r.line_text, r.closed AND len(r.fields) = len(h.fields) AS whole,
         list_has_all(h.fields, wanted) AS has_columns,
         [r.fields[list_position(h.fields, name)] FOR name IN wanted] AS t
  FROM split r JOIN split h ON h.file_name = r.file_name AND h.is_header,
       (SELECT ['order_id', 'order_date', 'region', 'channel', 'customer_segment', 'category',
                'product_name', 'units_sold', 'unit_price', 'discount_pct', 'gross_revenue',
                'net_revenue', 'cost', 'profit'] AS wanted)
  WHERE NOT r.is_header AND r.line_text <> ''
), numerals AS (
  SELECT *, [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN x END FOR x IN t] AS i,
         [CASE WHEN regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') THEN x END FOR x IN t] AS d
  FROM bound
), typed AS (
  SELECT * EXCLUDE (i, d), try_cast(i[1] AS BIGINT) AS order_id,
         CASE WHEN regexp_full_match(t[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND t[2] >= '0001'
              THEN try_cast(t[2] AS DATE) END AS order_date,
         t[3] AS region, t[4] AS channel, t[5] AS customer_segment, t[6] AS category,
         t[7] AS product_name, try_cast(i[8] AS INT) AS units_sold,
         try_cast(d[9] AS DECIMAL(18, 2)) AS unit_price, try_cast(d[10] AS DECIMAL(5, 4)) AS discount_pct,
         try_cast(d[11] AS DECIMAL(18, 2)) AS gross_revenue, try_cast(d[12] AS DECIMAL(18, 2)) AS net_revenue,
         try_cast(d[13] AS DECIMAL(18, 2)) AS cost, try_cast(d[14] AS DECIMAL(18, 2)) AS profit
  FROM numerals
)
SELECT * EXCLUDE (whole, has_columns, t),
       CASE WHEN NOT has_columns THEN 'missing_column'
            WHEN NOT whole THEN 'malformed'
            WHEN list_contains(t, '') THEN 'empty_field'
            WHEN order_date IS NULL THEN 'bad_date'
            WHEN list_count([order_id, units_sold, unit_price, discount_pct, gross_revenue,
                             net_revenue, cost, profit]) < 8 THEN 'bad_number'
       END AS reason
FROM typed
