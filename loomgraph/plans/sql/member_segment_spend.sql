-- Members, buyers, lines and spend per age band and club member status.
WITH m AS (SELECT * FROM purchases p WHERE p.customer_id IN (SELECT customer_id FROM members) AND p.article_id IN (SELECT article_id FROM articles)),
pc AS (SELECT customer_id, COUNT(*) AS lines, SUM(price) AS revenue FROM m GROUP BY 1)
SELECT CAST(floor(age / 10) * 10 AS BIGINT) AS age_band, club_member_status,
       COUNT(*) AS members, COUNT(pc.lines) AS buyers, COALESCE(SUM(pc.lines), 0)::BIGINT AS lines,
       COALESCE(SUM(pc.revenue), 0.0) AS revenue
FROM members LEFT JOIN pc USING (customer_id)
GROUP BY 1, 2
