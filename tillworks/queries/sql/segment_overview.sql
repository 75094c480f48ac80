select coalesce(s.segment, 'all') as segment, count(*) as customers, count(orders) as buyers,
    avg((orders > 1)::int) as repeat_rate, avg(spend) / 100 as avg_lifetime_value
from ${_exact_segments} s
group by rollup (s.segment)
