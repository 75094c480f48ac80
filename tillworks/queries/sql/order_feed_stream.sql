with orders as (
    select line_id, id as order_id, doc ->> 'store_id' as location_id,
        doc ->> 'customer' as customer_id,
        try_cast(doc ->> 'subtotal' as bigint) as subtotal,
        try_cast(doc ->> 'tax_paid' as bigint) as tax_paid,
        try_cast(doc ->> 'order_total' as bigint) as order_total,
        try_cast(doc ->> 'ordered_at' as timestamp)::date as ordered_at
    from ${_feed_lines}
    where target = 'orders' and is_valid
)
select order_id, location_id, customer_id,
    (subtotal * 0.01)::decimal(16, 2) as subtotal, (tax_paid * 0.01)::decimal(16, 2) as tax_paid,
    (order_total * 0.01)::decimal(16, 2) as order_total, ordered_at
from orders
where greatest(subtotal, tax_paid, order_total, 0) < 10000000000000000
    and least(subtotal, tax_paid, order_total, 0) > -10000000000000000
qualify row_number() over (partition by order_id order by line_id) = 1
