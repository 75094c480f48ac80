select acquisition_channel, count(*) as customer_count,
    (sum(spend) * 0.01)::decimal(16, 2) as total_revenue,
    (round(sum(spend) / count(*)) / 100)::decimal(16, 2) as avg_lifetime_value
from ${_customer_spend}
where acquisition_channel is not null
group by acquisition_channel
