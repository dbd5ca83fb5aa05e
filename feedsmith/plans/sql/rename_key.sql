SELECT id AS source_id, name, description, location, currency, rating, price, received_at FROM listings
