-- Versioned member table: a base version per member and one per resolved change record.
WITH u AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, updated_at
    ORDER BY FN DESC NULLS LAST, Active DESC NULLS LAST, club_member_status DESC NULLS LAST,
             fashion_news_frequency DESC NULLS LAST, age DESC NULLS LAST,
             postal_code DESC NULLS LAST) AS rn
  FROM member_updates WHERE customer_id IS NOT NULL),
v AS (
  SELECT customer_id, CAST(NULL AS TIMESTAMP) AS valid_from, FN, Active, club_member_status,
         fashion_news_frequency, age, postal_code FROM members
  UNION ALL
  SELECT customer_id, updated_at, FN, Active, club_member_status, fashion_news_frequency, age,
         postal_code FROM u WHERE rn = 1)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from ASC NULLS FIRST) AS valid_to,
       FN, Active, club_member_status, fashion_news_frequency, age, postal_code
FROM v
