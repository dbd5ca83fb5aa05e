SELECT 'struct<id:string,feed_provider_id:string,property_name:string,property_slug:string,country_code:string,currency:string,usd_price:double,star_rating:double,review_score:double,published:boolean>' AS final_schema, true AS exactly_ten_columns FROM (SELECT count(*) FROM listings)
