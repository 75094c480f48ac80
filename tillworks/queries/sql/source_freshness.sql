with newest(source_name, newest_at) as (
    select 'orders', max(ordered_at) from raw_orders
    union all select 'sessions', max(started_at) from raw_sessions
    union all select 'web_events', max(occurred_at) from raw_web_events
    union all select 'checkouts', max(started_at) from raw_checkouts
    union all select 'customer_accounts', max(updated_at) from raw_extracts where kind = 'account'
    union all select 'inventory_levels', max(updated_at) from raw_extracts
        where kind = 'stock_level'
    union all select 'carts', max(cart.updated_at) from raw_records where kind = 'cart'
    union all
    select 'fulfillment_orders', max(fulfillment.created_at) from raw_records
    where kind = 'fulfillment'
    union all select 'stores', max(store.opened_at) from raw_lookups where kind = 'store'
)
select *, date_sub('second', newest_at, timestamp '2025-06-16') as age_seconds from newest
