WITH records AS (SELECT customer_id, updated_at::DATE AS night FROM member_updates),
known AS (
  SELECT customer_id, DATE '0001-01-01' AS since FROM members
  UNION ALL
  SELECT customer_id, min(night) FROM records
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM members) GROUP BY 1),
lines AS (
  SELECT *, ingested_at::DATE AS night,
         min(ingested_at) OVER (PARTITION BY t_dat, customer_id, article_id, price, sales_channel_id) AS first_at
  FROM purchases),
fates AS (
  SELECT l.night, CASE WHEN ingested_at > first_at THEN 'redelivered'
                       WHEN since <= l.night AND article_id IN (SELECT article_id FROM articles) THEN 'linked'
                       ELSE 'rejected' END AS fate
  FROM lines l LEFT JOIN known USING (customer_id)),
applied AS (SELECT DISTINCT night, customer_id, since FROM records JOIN known USING (customer_id))
SELECT night, (SELECT count(*) FROM applied a WHERE a.night = n.night AND since = night) AS members_added,
       (SELECT count(*) FROM applied a WHERE a.night = n.night AND since < night) AS members_updated,
       (SELECT count(*) FROM fates f WHERE f.night = n.night) AS lines,
       (SELECT count(*) FROM fates f WHERE f.night = n.night AND fate = 'redelivered') AS redelivered,
       (SELECT count(*) FROM fates f WHERE f.night = n.night AND fate = 'rejected') AS rejected,
       (SELECT count(*) FROM fates f WHERE f.night = n.night AND fate = 'linked') AS linked
FROM (SELECT night FROM lines UNION SELECT night FROM records) n
