select date_trunc('month', first_date)::date as first_order_month, count(*) as customers,
    sum(orders)::bigint as count_lifetime_orders,
    (sum(pretax) * 0.01)::decimal(16, 2) as lifetime_spend_pretax,
    (sum(spend) * 0.01)::decimal(16, 2) as lifetime_spend,
    (round(sum(pretax) / sum(orders)) / 100)::decimal(16, 2) as average_order_value
from ${_customer_spend}
where orders is not null
group by 1
