-- uses: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT basket) FROM basket_items) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 5
