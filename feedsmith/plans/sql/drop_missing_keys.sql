SELECT * FROM listings WHERE id IS NOT NULL
