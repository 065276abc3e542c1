WITH bands(channel_name, low, high) AS (
  VALUES ('Webshop', 0.05, 0.18), ('Storefront', 0.01, 0.12), ('Trade Desk', 0.10, 0.28)
), judged AS (
  SELECT *, discount_pct - high - CASE WHEN month(order_date) >= 11 THEN 0.08 ELSE 0 END AS excess
  FROM dated_facts JOIN dim_channel USING (channel_id) JOIN bands USING (channel_name)
)
SELECT channel_name AS channel, month_start AS month, count(*) AS orders,
       count(*) FILTER (discount_pct < low) AS below_band, count(*) FILTER (excess > 0) AS above_band,
       round(sum(gross_revenue::DECIMAL(20, 2) * greatest(excess, 0)), 2) AS excess_discount
FROM judged
GROUP BY 1, 2
