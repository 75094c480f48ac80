select month, count(*) as order_count, count(distinct customer) as customer_count,
    (sum(order_total) * 0.01)::decimal(16, 2) as revenue,
    (round(sum(order_total) / count(*)) / 100)::decimal(16, 2) as avg_order_value,
    (sum(cost) * 0.01)::decimal(16, 2) as total_supply_cost,
    (
        round(10000 * (sum(order_total) - sum(cost)) / nullif(sum(order_total), 0)) / 10000
    )::decimal(16, 4) as gross_margin_pct
from ${_baskets}
group by month
