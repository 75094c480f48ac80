with totals(view_name, row_count, filled, cents) as (
    select 'stg_orders', count(*), count(customer), sum(order_total) from raw_orders
    union all select 'stg_order_items', count(*), count(sku), null from raw_items
    union all
    select 'stg_products', count(*), count(nullif(brand_id, '')), sum(price) from raw_products
    union all
    select 'stg_customers', count(*), count(nullif(campaign_id, '')), null from raw_customers
    union all
    select 'stg_sessions', count(*), count(nullif(customer_id, '')), null from raw_sessions
    union all
    select 'stg_web_events', count(*), count(nullif(product_sku, '')), null from raw_web_events
    union all
    select 'stg_checkouts', count(*), count(nullif(customer_id, '')), sum(shipping_cost_cents)
    from raw_checkouts
    union all
    select 'stg_payment_attempts', count(*), count(nullif(payment_method_id, '')), sum(amount_cents)
    from raw_payment_attempts
)
select view_name, row_count, row_count - filled as missing_count,
    (cents * 0.01)::decimal(16, 2) as dollar_total
from totals
