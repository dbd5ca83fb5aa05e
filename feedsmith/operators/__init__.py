"""DataFrame transforms: keys, reviews, the listing mapping and API payloads."""
