select order_date as metric_date, (sum(price) * 0.01)::decimal(16, 2) as revenue,
    (coalesce(sum(price) filter (type = 'food'), 0) * 0.01)::decimal(16, 2) as food_revenue,
    (coalesce(sum(price) filter (type = 'beverage'), 0) * 0.01)::decimal(16, 2) as drink_revenue
from ${_dated_items}
group by order_date
