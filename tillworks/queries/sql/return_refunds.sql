select id as return_id, shipment_id, reason, status,
    coalesce(len(line_items), 0) as line_item_count,
    (select coalesce(sum(l.quantity), 0) from unnest(line_items) u(l))::bigint as total_quantity,
    coalesce(len(inspections), 0) as inspection_count,
    (select count(*) from unnest(inspections) u(i) where i.inspection_result = 'resellable')
        as resellable_count,
    exists (
        select 1 from unnest(inspections) u(i)
        where i.inspection_result is distinct from 'resellable'
    ) as has_unsellable_items,
    (refund_amount_cents * 0.01)::decimal(16, 2) as refund_amount,
    date_sub('hour', requested_at, refunded_at) as hours_to_refund,
    refund_status = 'completed' as is_refunded
from (select id, return_request.* from raw_records where kind = 'return_request')
