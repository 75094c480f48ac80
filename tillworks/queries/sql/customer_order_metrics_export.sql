select id as customer_id, orders as count_lifetime_orders,
    (pretax * 0.01)::decimal(16, 2) as lifetime_spend_pretax,
    (round(pretax / orders) / 100)::decimal(16, 2) as average_order_value
from ${_customer_spend}
