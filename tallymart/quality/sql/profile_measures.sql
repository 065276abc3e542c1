WITH names AS (
  SELECT ['units_sold', 'unit_price', 'discount_pct', 'gross_revenue', 'net_revenue', 'cost', 'profit'] AS list
), long AS (
  SELECT unnest(list) AS measure, profit,
         unnest([units_sold::DECIMAL(20, 4), unit_price, discount_pct, gross_revenue, net_revenue, cost, profit]) AS x
  FROM feed_messages, names
)
SELECT measure, count(x) AS value_count, count(DISTINCT x) AS distinct_values,
       count(*) FILTER (x < 0) AS negative_values, count(*) FILTER (x = 0) AS zero_values,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_pop(x) AS stddev,
       nullif(corr(x, profit), 'NaN') AS corr_with_profit
FROM (SELECT unnest(list) AS measure FROM names) LEFT JOIN long USING (measure)
GROUP BY measure
