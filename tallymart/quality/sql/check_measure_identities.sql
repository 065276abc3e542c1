WITH tested AS (
  SELECT order_id, unnest(['gross_revenue', 'net_revenue', 'profit']) AS measure,
         unnest([gross_revenue, net_revenue, profit]) AS stored,
         unnest([units_sold * unit_price::DECIMAL(28, 2),
                 round(gross_revenue::DECIMAL(28, 2) * (1 - discount_pct), 2),
                 net_revenue::DECIMAL(28, 2) - cost]) AS expected
  FROM fact_sales
)
SELECT *, stored - expected AS difference FROM tested WHERE abs(stored - expected) > 0.01
