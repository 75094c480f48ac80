select s.id as location_id, s.store.name as location_name, count(*) as order_count,
    (sum(order_total) * 0.01)::decimal(16, 2) as revenue,
    (round(sum(order_total) / count(*)) / 100)::decimal(16, 2) as avg_order_value,
    row_number() over (order by sum(order_total) desc nulls last, s.id nulls last) as revenue_rank
from ${_orders} o
left join raw_lookups s on s.kind = 'store' and s.id = o.store_id
group by 1, 2
