SELECT currency, CAST(count(*) AS BIGINT) AS rows, coalesce(currency, 'USD') AS output_currency FROM listings GROUP BY currency
