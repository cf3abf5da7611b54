-- Customer keys of the member change batch that are null or occur more than once.
SELECT customer_id, COUNT(*) AS "rows" FROM member_updates
GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
