select month, (sum(price) * 0.01)::decimal(16, 2) as revenue, median(price) / 100 as median_revenue,
    (
        round(10000 * coalesce(sum(price) filter (type = 'food'), 0) / nullif(sum(price), 0))
        / 10000
    )::decimal(16, 4) as food_revenue_pct,
    (
        round(10000 * coalesce(sum(price) filter (type = 'beverage'), 0) / nullif(sum(price), 0))
        / 10000
    )::decimal(16, 4) as drink_revenue_pct,
    (sum(cost) * 0.01)::decimal(16, 2) as order_cost,
    ((sum(price) - sum(cost)) * 0.01)::decimal(16, 2) as gross_profit
from ${_dated_items}
group by month
