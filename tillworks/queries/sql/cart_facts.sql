with carts as (select id, cart.* from raw_records where kind = 'cart'),
contents as (
    select id, count(*) as lines, sum(l.quantity) filter (is_active) as quantity,
        sum(l.quantity * l.unit_price_cents) filter (is_active) as cents,
        count(*) filter (l.is_saved_for_later) as saved
    from (
        select id, l, l.removed_at is null and l.is_saved_for_later is false as is_active
        from carts, unnest(line_items) u(l)
    )
    group by id
)
select id as cart_id, nullif(customer_id, '') as customer_id, session_id, status,
    coalesce(lines, 0) as line_item_count, coalesce(quantity, 0)::bigint as active_quantity,
    (coalesce(cents, 0) * 0.01)::decimal(16, 2) as cart_subtotal,
    coalesce(saved, 0) as saved_for_later_count, status = 'abandoned' as is_abandoned
from carts
left join contents using (id)
