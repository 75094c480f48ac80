select
    case
        when foods > 0 and drinks > 0 then 'food_and_drink'
        when foods > 0 then 'food_only'
        when drinks > 0 then 'drink_only'
        else 'other'
    end as category,
    count(*) as order_count, (sum(order_total) * 0.01)::decimal(16, 2) as revenue,
    (
        round(10000 * sum(order_total) / nullif(sum(sum(order_total)) over (), 0)) / 10000
    )::decimal(16, 4) as revenue_share
from ${_baskets}
group by 1
