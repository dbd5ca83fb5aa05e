SELECT id AS source_id, CAST(coalesce(rating['stars'], 0.0) AS DOUBLE) AS star_rating FROM listings WHERE id IS NOT NULL
