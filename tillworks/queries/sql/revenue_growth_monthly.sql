with months as (
    select store_id, month, sum(price) as cents
    from ${_dated_items}
    where store_id is not null
    group by all
)
select m.store_id as location_id, m.month, (m.cents * 0.01)::decimal(16, 2) as revenue,
    (p.cents * 0.01)::decimal(16, 2) as previous_revenue,
    (m.cents - p.cents) * 100 / nullif(p.cents, 0) as growth_pct
from months m
left join months p on p.store_id = m.store_id and p.month + interval 1 month = m.month
