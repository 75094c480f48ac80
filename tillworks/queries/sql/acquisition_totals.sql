select count(*) as channels, coalesce(sum(customer_count), 0)::bigint as acquired_customers,
    coalesce(sum(total_revenue), 0)::decimal(16, 2) as acquired_revenue,
    avg(avg_lifetime_value) as channel_lifetime_value
from ${acquisition_channel_value}
