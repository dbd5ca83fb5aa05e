SELECT CAST(count(*) AS BIGINT) AS dropped_rows_missing_source_id FROM listings WHERE id IS NULL
