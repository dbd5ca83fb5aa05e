SELECT id AS source_id, coalesce(name['en-us'], name['de'], name['fr'], name['es']) AS name FROM listings
