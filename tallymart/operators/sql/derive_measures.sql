WITH gross AS (
  SELECT *, try_cast(units_sold * unit_price::DECIMAL(28, 2) AS DECIMAL(18, 2)) AS gross_revenue,
         CASE WHEN cost_ratio < 0.35 THEN 0.35 WHEN cost_ratio > 0.9 THEN 0.9 ELSE cost_ratio END AS share
  FROM order_drafts
), net AS (
  SELECT draft_id, gross_revenue,
         try_cast(round(gross_revenue::DECIMAL(28, 2) * (1 - discount_pct), 2) AS DECIMAL(18, 2)) AS net_revenue,
         try_cast(round(gross_revenue::DECIMAL(28, 2) * share, 2) AS DECIMAL(18, 2)) AS cost
  FROM gross
)
SELECT *, try_cast(net_revenue::DECIMAL(28, 2) - cost AS DECIMAL(18, 2)) AS profit FROM net
