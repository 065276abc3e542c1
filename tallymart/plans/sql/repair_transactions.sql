WITH uses AS (
  SELECT feed_seq, column_name, spelling, count(*) OVER (PARTITION BY column_name, spelling) AS n,
         trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain
  FROM feed_messages
  UNPIVOT (spelling FOR column_name IN (region, channel, customer_segment, category, product_name))
), chosen AS (
  SELECT feed_seq, map(list(column_name), list(preferred)) AS best
  FROM (SELECT *, first_value(spelling) OVER (PARTITION BY column_name, plain ORDER BY n DESC, spelling) AS preferred FROM uses)
  GROUP BY feed_seq
), filled AS (
  SELECT *,
         coalesce(gross_revenue, try_cast(units_sold * unit_price::DECIMAL(28, 2) AS DECIMAL(18, 2))) AS g,
         coalesce(net_revenue, try_cast(round(g::DECIMAL(28, 2) * (1 - discount_pct), 2) AS DECIMAL(18, 2))) AS n,
         coalesce(cost, try_cast(n::DECIMAL(28, 2) - profit AS DECIMAL(18, 2))) AS c,
         coalesce(profit, try_cast(n::DECIMAL(28, 2) - c AS DECIMAL(18, 2))) AS p
  FROM feed_messages LEFT JOIN chosen USING (feed_seq)
), repaired AS (
  SELECT feed_seq, order_id, order_date, best['region'] AS region, best['channel'] AS channel,
         best['customer_segment'] AS customer_segment, best['category'] AS category,
         best['product_name'] AS product_name, units_sold, unit_price, discount_pct,
         g AS gross_revenue, n AS net_revenue, c AS cost, p AS profit,
         nullif(concat_ws(',',
           if(best['region'] != f.region, 'region', NULL),
           if(best['channel'] != f.channel, 'channel', NULL),
           if(best['customer_segment'] != f.customer_segment, 'customer_segment', NULL),
           if(best['category'] != f.category, 'category', NULL),
           if(best['product_name'] != f.product_name, 'product_name', NULL),
           if(g IS DISTINCT FROM f.gross_revenue, 'gross_revenue', NULL),
           if(n IS DISTINCT FROM f.net_revenue, 'net_revenue', NULL),
           if(c IS DISTINCT FROM f.cost, 'cost', NULL),
           if(p IS DISTINCT FROM f.profit, 'profit', NULL)), '') AS changed_columns
  FROM filled f
)
SELECT *, CASE WHEN feed_seq NOT IN (SELECT feed_seq FROM repaired WHERE COLUMNS(* EXCLUDE changed_columns) IS NOT NULL)
               THEN 'incomplete' WHEN changed_columns IS NULL THEN 'clean' ELSE 'repaired' END AS status
FROM repaired
