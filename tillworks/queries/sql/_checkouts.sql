-- Each checkout with its amounts in cents.
select *, subtotal + shipping_cost_cents - discount - refunded as gross
from (
    select c.*,
        (
            select coalesce(sum(l.quantity * l.unit_price_cents), 0) from unnest(c.line_items) u(l)
        )::bigint as subtotal,
        (
            select coalesce(sum(r.discount_amount_cents), 0) from unnest(c.redemptions) u(r)
        )::bigint as discount,
        coalesce(p.refunded, 0)::bigint as refunded,
        coalesce(p.fees, 0)::bigint as fees
    from raw_checkouts c
    left join (
        select checkout_id, sum(refunded) as refunded, sum(fees) as fees
        from ${_attempts}
        group by checkout_id
    ) p on p.checkout_id = c.id
)
