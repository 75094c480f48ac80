select dimension, dimension_value, count(*) as shipments, count(delivered_at) as delivered,
    count(*) filter (was_late) as late,
    avg((not was_late)::int) filter (is_delivered) as on_time_rate,
    avg(hours_to_deliver) as avg_hours_to_deliver,
    avg(delivery_attempt_count) as avg_delivery_attempts
from (
    select *, unnest(['overall', 'carrier', 'status']) as dimension,
        unnest(['all', carrier_name, status]) as dimension_value
    from ${shipment_delivery}
)
where dimension_value is not null
group by all
