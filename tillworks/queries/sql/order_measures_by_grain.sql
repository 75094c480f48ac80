select grain, date_trunc(grain, order_date)::date as period_start, s.store.name as location_name,
    count(*) as orders, count(*) filter (order_number = 1) as new_customer_orders,
    count(*) filter (o.order_total >= 2000) as large_orders,
    count(*) filter (foods > 0) as food_orders, count(*) filter (drinks > 0) as drink_orders,
    (sum(o.order_total) * 0.01)::decimal(16, 2) as order_total,
    (sum(o.tax_paid) * 0.01)::decimal(16, 2) as tax_paid,
    (sum(cost) * 0.01)::decimal(16, 2) as order_cost
from (select *, unnest(['day', 'week', 'month', 'quarter', 'year']) as grain from ${_baskets}) o
left join raw_lookups s on s.kind = 'store' and s.id = o.store_id
group by all
