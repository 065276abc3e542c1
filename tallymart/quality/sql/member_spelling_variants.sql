WITH spellings AS (
  SELECT column_name, spelling, count(*) AS row_count,
         trim(regexp_replace(lower(nfc_normalize(spelling)), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain
  FROM feed_messages
  UNPIVOT (spelling FOR column_name IN (region, channel, customer_segment, category, product_name))
  GROUP BY 1, 2
)
SELECT column_name, spelling, row_count,
       first_value(spelling) OVER (PARTITION BY column_name, plain ORDER BY row_count DESC, spelling) AS preferred
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, plain) > 1
