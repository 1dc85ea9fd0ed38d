-- with: category_performance
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, total_events, purchases, revenue, conversion_rate
FROM category_performance ORDER BY revenue DESC, category ASC NULLS LAST LIMIT 10
