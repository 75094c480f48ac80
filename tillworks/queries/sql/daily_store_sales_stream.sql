select order_date, store_id as location_id, count(*) as order_count,
    (sum(order_total) * 0.01)::decimal(16, 2) as revenue
from ${_orders}
group by all
