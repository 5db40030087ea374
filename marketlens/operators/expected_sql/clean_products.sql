WITH t AS (
  SELECT p.*, coalesce(c.product_category_name_english, 'unknown') AS eng
  FROM products p LEFT JOIN category_translation c
    ON p.product_category_name = c.product_category_name
), l AS (
  SELECT t.*,
         array_to_string(list_transform(string_split(lower(replace(eng, '_', ' ')), ' '),
                         lambda w: upper(w[1:1]) || w[2:]), ' ') AS lab
  FROM t
)
SELECT product_id, product_category_name, eng AS product_category_name_english,
       CASE WHEN regexp_replace(lab, '\A[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z', '', 'g') = '' THEN 'Unknown' ELSE lab END
         AS product_category_label,
       CAST(product_name_lenght AS DOUBLE) AS product_name_lenght,
       CAST(product_description_lenght AS DOUBLE) AS product_description_lenght,
       CAST(product_photos_qty AS DOUBLE) AS product_photos_qty,
       CAST(product_weight_g AS DOUBLE) AS product_weight_g,
       CAST(product_length_cm AS DOUBLE) AS product_length_cm,
       CAST(product_height_cm AS DOUBLE) AS product_height_cm,
       CAST(product_width_cm AS DOUBLE) AS product_width_cm
FROM l
