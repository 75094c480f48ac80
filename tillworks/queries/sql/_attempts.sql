-- Each payment attempt with the cents that it captured, refunded and cost.
select a.*,
    (select coalesce(sum(c.amount_cents), 0) from unnest(a.captures) u(c))::bigint as captured,
    (
        select coalesce(sum(r.amount_cents), 0) from unnest(a.refunds) u(r)
        where r.status = 'completed'
    )::bigint as refunded,
    (
        select coalesce(sum(round(c.amount_cents * 0.029) + 30), 0) from unnest(a.captures) u(c)
    )::bigint as fees
from raw_payment_attempts a
