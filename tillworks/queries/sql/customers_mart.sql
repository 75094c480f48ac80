select id as customer_id, name as customer_name, orders as count_lifetime_orders,
    first_date as first_ordered_at, last_date as last_ordered_at,
    (pretax * 0.01)::decimal(16, 2) as lifetime_spend_pretax,
    (tax * 0.01)::decimal(16, 2) as lifetime_tax_paid,
    (spend * 0.01)::decimal(16, 2) as lifetime_spend,
    if(orders > 1, 'returning', 'new') as customer_type
from ${_customer_spend}
