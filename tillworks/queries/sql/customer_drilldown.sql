with best as (
    select * from ${customers_mart}
    where count_lifetime_orders is not null
    order by lifetime_spend desc nulls last, customer_id
    limit 1
)
select customer_id, customer_name, count_lifetime_orders, lifetime_spend, order_id, ordered_at,
    order_total, count_order_items
from best
join ${orders_mart} using (customer_id)
order by ordered_at desc, order_id
limit 50
