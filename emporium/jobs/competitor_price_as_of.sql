-- Every silver line with the latest earlier offer of the same product by another seller.
WITH line AS (
  SELECT order_item_pk, order_id, product_id, seller_id, price, sold_at
  FROM {{consolidate_order_items}}
  LEFT JOIN (SELECT order_id, min(order_purchase_timestamp) AS sold_at FROM {{clean_orders}} WHERE order_id IS NOT NULL GROUP BY order_id) USING (order_id)
), competitor AS (
  SELECT l.order_item_pk, o.seller_id, o.price, o.sold_at,
         row_number() OVER (PARTITION BY l.order_item_pk ORDER BY o.sold_at DESC, o.price, o.seller_id) AS n
  FROM line l JOIN line o ON o.product_id = l.product_id AND o.seller_id <> l.seller_id AND o.sold_at < l.sold_at AND o.price > 0
)
SELECT l.*, c.seller_id AS competitor_seller_id, c.price AS competitor_price, c.sold_at AS competitor_sold_at
FROM line l LEFT JOIN competitor c ON c.order_item_pk = l.order_item_pk AND c.n = 1
