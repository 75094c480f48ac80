select id as checkout_id, cart_id, nullif(customer_id, '') as customer_id, status,
    coalesce(len(line_items), 0) as line_item_count,
    (select coalesce(sum(l.quantity), 0) from unnest(line_items) u(l))::bigint as total_quantity,
    subtotal as items_subtotal_cents, subtotal + shipping_cost_cents as order_total_cents,
    (select min(e.occurred_at) from unnest(event_log) u(e) where e.event_type = 'address_entered')
        as address_entered_at,
    (select min(e.occurred_at) from unnest(event_log) u(e) where e.event_type = 'shipping_selected')
        as shipping_selected_at,
    coalesce(len(failures), 0) as failure_count,
    (select max(f.failure_reason) from unnest(failures) u(f)) as last_failure_reason,
    date_sub('second', started_at, completed_at) as time_to_complete_seconds,
    status = 'completed' as is_completed
from ${_checkouts}
