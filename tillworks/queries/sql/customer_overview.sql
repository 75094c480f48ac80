select count(*) as customers, count(orders) as buyers, avg((orders > 1)::int) as repeat_rate,
    avg(spend) / 100 as avg_lifetime_value, count(*) filter (segment = 'New') as new_customers
from ${_exact_segments}
