SELECT upper(coalesce(location['country'], description['trader']['address']['country'])) AS country_code,
       coalesce(currency, 'USD') AS currency,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(price) AS BIGINT) AS priced,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM listings WHERE id IS NOT NULL
GROUP BY 1, 2
