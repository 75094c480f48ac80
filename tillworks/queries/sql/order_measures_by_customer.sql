select month, c.customer_type, date_trunc('month', c.first_ordered_at)::date as first_order_month,
    count(*) as orders, count(*) filter (order_number = 1) as new_customer_orders,
    count(*) filter (o.order_total >= 2000) as large_orders,
    count(*) filter (foods > 0) as food_orders, count(*) filter (drinks > 0) as drink_orders,
    (sum(o.order_total) * 0.01)::decimal(16, 2) as order_total,
    (sum(o.tax_paid) * 0.01)::decimal(16, 2) as tax_paid,
    (sum(cost) * 0.01)::decimal(16, 2) as order_cost
from ${_baskets} o
left join ${customers_mart} c on c.customer_id = o.customer
group by all
