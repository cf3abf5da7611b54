-- Lines, revenue and distinct buyers per day and sales channel.
SELECT t_dat, sales_channel_id, COUNT(*) AS lines, SUM(price) AS revenue,
       COUNT(DISTINCT customer_id) AS buyers
FROM purchases GROUP BY t_dat, sales_channel_id
