with orphans(check_name, row_id, missing_key) as (
    select 'item_order', id, order_id from raw_items
    where order_id not in (select id from raw_orders)
    union all
    select 'order_customer', id, customer from raw_orders
    where customer not in (select id from raw_customers)
    union all
    select 'event_session', id, session_id from raw_web_events
    where session_id not in (select id from raw_sessions)
    union all
    select 'event_product', id, product_sku from raw_web_events
    where product_sku not in (select sku from raw_products)
    union all
    select 'session_customer', id, customer_id from raw_sessions
    where customer_id not in (select id from raw_customers)
    union all
    select 'checkout_cart', id, cart_id from raw_checkouts
    where cart_id not in (select id from raw_records where kind = 'cart')
    union all
    select 'attempt_checkout', id, checkout_id from raw_payment_attempts
    where checkout_id not in (select id from raw_checkouts)
)
select *, count(*) as row_count from orphans where missing_key <> '' group by all
