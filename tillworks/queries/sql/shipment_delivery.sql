with shipments as (
    select *,
        (select min(e.occurred_at) from unnest(event_log) u(e) where e.event_type = 'delivered')
            as delivered_at
    from (select id, shipment.* from raw_records where kind = 'shipment')
)
select s.id as shipment_id, carrier_id, c.carrier.name as carrier_name, status,
    coalesce(len(line_items), 0) as line_item_count,
    (select coalesce(sum(l.quantity), 0) from unnest(line_items) u(l))::bigint as total_quantity,
    coalesce(len(delivery_attempts), 0) as delivery_attempt_count, delivered_at,
    delivered_at is not null as is_delivered,
    date_sub('hour', shipped_at, delivered_at) as hours_to_deliver,
    if(delivered_at is null, false, delivered_at > estimated_delivery_at) as was_late
from shipments s
left join raw_lookups c on c.kind = 'carrier' and c.id = s.carrier_id
