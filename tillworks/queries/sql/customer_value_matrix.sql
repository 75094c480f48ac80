select segment, orders as frequency, count(*) as buyers, avg(spend) / 100 as avg_lifetime_value
from ${_exact_segments}
where orders is not null
group by all
