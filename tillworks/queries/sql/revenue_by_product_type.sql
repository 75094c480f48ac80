select date_trunc('quarter', order_date)::date as quarter, type as product_type,
    (sum(price) * 0.01)::decimal(16, 2) as revenue,
    (sum(cost) * 0.01)::decimal(16, 2) as order_cost,
    ((sum(price) - sum(cost)) * 0.01)::decimal(16, 2) as gross_profit
from ${_dated_items}
group by all
