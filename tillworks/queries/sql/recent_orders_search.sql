select order_id, customer_id, ordered_at, order_total, count_order_items, customer_order_number
from (select * from ${orders_mart} order by ordered_at desc, order_id limit 500)
where regexp_matches(order_id, 'A[0-9]', 'i') and regexp_matches(customer_id, 'B', 'i')
