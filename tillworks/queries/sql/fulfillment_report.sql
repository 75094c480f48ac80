select dimension, dimension_value, count(*) as orders, avg(is_shipped::int) as shipped_rate,
    avg(is_cancelled::int) as cancelled_rate, avg(picking_minutes) as avg_picking_minutes,
    avg(packing_minutes) as avg_packing_minutes, avg(hours_to_ship) as avg_hours_to_ship
from (
    select *, unnest(['overall', 'warehouse', 'status']) as dimension,
        unnest(['all', warehouse_name, status]) as dimension_value
    from ${fulfillment_performance}
)
where dimension_value is not null
group by all
