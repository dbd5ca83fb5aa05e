SELECT id AS source_id,
       name['en-us'] AS name_en_us,
       description['trader']['address']['city'] AS city,
       description['trader']['address']['country'] AS trader_country,
       location['country'] AS location_country,
       rating['stars'] AS stars
FROM listings
