WITH once AS (SELECT DISTINCT ON (article_id) * FROM articles),
votes AS (
  SELECT product_code, product_type_no, col, trim(regexp_replace(raw, '[\s\v\p{Z}\x{85}]+', ' ', 'g')) AS text
  FROM (SELECT product_code, product_type_no, unnest(['name', 'type', 'group']) AS col,
               unnest([prod_name, product_type_name, product_group_name]) AS raw FROM once)
), spelled AS (
  SELECT product_code, col, lower(text) AS value, text, count(*) AS n FROM votes GROUP BY ALL
), best_spelling AS (
  SELECT product_code, col, value, text, sum(n) OVER (PARTITION BY product_code, col, value) AS total,
         row_number() OVER (PARTITION BY product_code, col, value ORDER BY n DESC, text) AS place FROM spelled
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY product_code, col ORDER BY total DESC, value) AS rank,
         count(*) OVER (PARTITION BY product_code, col) AS distinct_values
  FROM best_spelling WHERE place = 1
), numbers AS (
  SELECT v.product_code, v.product_type_no,
         row_number() OVER (PARTITION BY v.product_code ORDER BY count(*) DESC, v.product_type_no) AS place
  FROM votes v JOIN chosen c ON c.product_code = v.product_code AND c.col = 'type' AND v.col = 'type'
       AND c.rank = 1 AND c.value = lower(v.text)
  GROUP BY 1, 2
)
SELECT c.product_code, (SELECT count(*) FROM once o WHERE o.product_code = c.product_code) AS articles,
       max(text) FILTER (col = 'name') AS prod_name, max(n.product_type_no) AS product_type_no,
       max(text) FILTER (col = 'type') AS product_type_name, max(text) FILTER (col = 'group') AS product_group_name,
       count(*) FILTER (distinct_values > 1)::INT AS conflicts
FROM chosen c JOIN numbers n ON n.product_code = c.product_code AND n.place = 1
WHERE rank = 1 GROUP BY 1
