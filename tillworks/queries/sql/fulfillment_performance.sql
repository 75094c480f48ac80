with fulfillments as (select id, fulfillment.* from raw_records where kind = 'fulfillment'),
steps as (
    select id,
        min(e.occurred_at) filter (e.event_type = 'picking_started') as pick_start,
        min(e.occurred_at) filter (e.event_type = 'picking_completed') as pick_end,
        min(e.occurred_at) filter (e.event_type = 'packing_started') as pack_start,
        min(e.occurred_at) filter (e.event_type = 'packing_completed') as pack_end
    from fulfillments, unnest(event_log) u(e)
    group by id
)
select f.id as fulfillment_order_id, warehouse_id, w.warehouse.name as warehouse_name, status,
    coalesce(len(line_items), 0) as line_item_count,
    (select coalesce(sum(l.quantity), 0) from unnest(line_items) u(l))::bigint as total_quantity,
    date_sub('minute', pick_start, pick_end) as picking_minutes,
    date_sub('minute', pack_start, pack_end) as packing_minutes, completed_at as shipped_at,
    date_sub('hour', created_at, completed_at) as hours_to_ship,
    status = 'shipped' as is_shipped, status = 'cancelled' as is_cancelled
from fulfillments f
left join steps on steps.id = f.id
left join raw_lookups w on w.kind = 'warehouse' and w.id = f.warehouse_id
