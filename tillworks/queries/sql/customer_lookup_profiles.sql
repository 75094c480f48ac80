select customer_id,
    row_number() over (order by lifetime_spend desc nulls last, customer_id) as lookup_rank,
    customer_name, count_lifetime_orders, lifetime_spend, s.segment, support_ticket_count,
    coalesce(nullif(acquisition_channel, ''), 'unknown') as acquisition_channel,
    coalesce(nullif(account_status, ''), 'n/a') as account_status
from ${customer_360} c
join ${_exact_segments} s on s.id = c.customer_id
