with days as (
    select unnest(generate_series(first_day, last_day, interval 1 day))::date as metric_date
    from (select min(order_date) as first_day, max(order_date) as last_day from ${_orders})
)
select metric_date, (coalesce(sum(price), 0) * 0.01)::decimal(16, 2) as revenue,
    (sum(coalesce(sum(price), 0)) over (order by metric_date) * 0.01)::decimal(16, 2)
        as cumulative_revenue
from days
left join ${_dated_items} on order_date = metric_date
group by metric_date
