-- Each customer's segment against exact quartiles.
with scored as (
    select *, date '2025-06-16' - last_date as recency,
        quantile_disc(orders, 0.5) over () as orders_p50,
        quantile_disc(orders, 0.75) over () as orders_p75,
        quantile_disc(spend, 0.75) over () as spend_p75
    from ${_customer_spend}
)
select id, orders, spend,
    case
        when recency > 180 then 'Churned'
        when recency > 90 then 'At Risk'
        when orders = 1 and recency <= 30 then 'New'
        when orders >= orders_p75 and spend >= spend_p75 and recency <= 60 then 'Champions'
        when orders >= orders_p50 and recency <= 90 then 'Loyal'
        when spend >= spend_p75 then 'High Value'
        else 'Occasional'
    end as segment
from scored
