SELECT id AS source_id, id AS feed_provider_id FROM listings WHERE id IS NOT NULL
