select order_date as metric_date, count(*) as orders,
    count(*) filter (order_number = 1) as new_customer_orders,
    (sum(order_total) * 0.01)::decimal(16, 2) as order_total,
    count(*) filter (foods > 0) as food_orders,
    count(*) filter (drinks > 0) as drink_orders
from ${_baskets}
group by order_date
