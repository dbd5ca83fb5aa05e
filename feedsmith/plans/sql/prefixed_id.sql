SELECT id AS source_id, 'GEN-' || id AS id FROM listings WHERE id IS NOT NULL
