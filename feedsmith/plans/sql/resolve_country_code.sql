SELECT id AS source_id, upper(coalesce(location['country'], description['trader']['address']['country'])) AS country_code FROM listings WHERE id IS NOT NULL
