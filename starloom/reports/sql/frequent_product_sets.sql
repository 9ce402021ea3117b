-- uses: basket_items
WITH pairs AS (
    SELECT a.basket, [a.item, b.item] AS products
    FROM basket_items AS a JOIN basket_items AS b ON a.basket = b.basket AND a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= 25
),
triples AS (
    SELECT basket, list_append(pairs.products, item) AS products
    FROM pairs JOIN basket_items USING (basket)
    WHERE item > pairs.products[2]
    QUALIFY count(*) OVER (PARTITION BY pairs.products, item) >= 25
),
quadruples AS (
    SELECT basket, list_append(triples.products, item) AS products
    FROM triples JOIN basket_items USING (basket)
    WHERE item > triples.products[3]
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count
FROM (SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY products
HAVING count(*) >= 25
