-- needs: fact_order_items, clean_customers, clean_sellers, geolocation_by_zip
SELECT f.order_id, f.order_item_id, f.seller_id, c.customer_zip_code_prefix, s.seller_zip_code_prefix,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(cg.lat) - radians(sg.lat)) / 2), 2)
           + cos(radians(sg.lat)) * cos(radians(cg.lat)) * pow(sin((radians(cg.lng) - radians(sg.lng)) / 2), 2)))
         AS distance_km,
       f.freight_value
FROM fact_order_items f
LEFT JOIN clean_customers c ON f.customer_id = c.customer_id
LEFT JOIN clean_sellers s ON f.seller_id = s.seller_id
LEFT JOIN geolocation_by_zip cg ON c.customer_zip_code_prefix = cg.zip_code_prefix
LEFT JOIN geolocation_by_zip sg ON s.seller_zip_code_prefix = sg.zip_code_prefix
