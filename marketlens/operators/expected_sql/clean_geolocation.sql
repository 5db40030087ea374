SELECT geolocation_zip_code_prefix,
       CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
       CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
       lower(regexp_replace(geolocation_city, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS geolocation_city,
       upper(regexp_replace(geolocation_state, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g')) AS geolocation_state
FROM geolocation
