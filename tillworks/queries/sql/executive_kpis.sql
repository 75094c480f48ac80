with months as (
    select *, row_number() over (order by month desc) as age,
        (revenue * 100)::bigint as cents, (avg_order_value * 100)::bigint as order_cents
    from ${store_sales_build}
    where month < '2025-06-01'
)
select c.month as current_month, p.month as prior_month, c.revenue,
    (round(10000 * (c.cents - p.cents) / nullif(p.cents, 0)) / 10000)::decimal(16, 4)
        as revenue_change_pct,
    c.order_count,
    (round(10000 * (c.order_count - p.order_count) / p.order_count) / 10000)::decimal(16, 4)
        as order_count_change_pct,
    c.customer_count,
    (
        round(10000 * (c.customer_count - p.customer_count) / nullif(p.customer_count, 0)) / 10000
    )::decimal(16, 4) as customer_count_change_pct,
    c.avg_order_value,
    (
        round(10000 * (c.order_cents - p.order_cents) / nullif(p.order_cents, 0)) / 10000
    )::decimal(16, 4) as avg_order_value_change_pct,
    c.gross_margin_pct,
    (
        select round(10000 * count(*) filter (status = 'completed') / nullif(count(*), 0)) / 10000
        from raw_checkouts
    )::decimal(16, 4) as checkout_conversion_rate,
    (
        select round(10000 * sum(refunded) / nullif(sum(captured), 0)) / 10000 from ${_attempts}
    )::decimal(16, 4) as refund_rate,
    (
        select round(10000 * count(*) filter (not was_late) / nullif(count(*), 0)) / 10000
        from ${shipment_delivery}
        where status = 'delivered'
    )::decimal(16, 4) as on_time_delivery_rate,
    (select count(*) from ${inventory_position} where is_below_reorder_point) as low_stock_count
from months c
join months p on p.age = c.age + 1
where c.age = 1
