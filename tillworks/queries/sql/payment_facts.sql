with methods as (
    select m.id, max(nullif(m.method_type, '')) as method_type,
        max(nullif(m.card_brand, '')) as card_brand
    from raw_customers, unnest(payment_methods) u(m)
    where m.id <> ''
    group by m.id
)
select a.id as payment_attempt_id, checkout_id, status as attempt_status,
    nullif(decline_reason, '') as decline_reason, method_type, card_brand,
    (amount_cents * 0.01)::decimal(16, 2) as attempted_amount,
    (captured * 0.01)::decimal(16, 2) as captured_amount,
    (refunded * 0.01)::decimal(16, 2) as refunded_amount,
    ((captured - refunded) * 0.01)::decimal(16, 2) as net_amount,
    coalesce(len(disputes), 0) as dispute_count,
    (select max(d.status) from unnest(disputes) u(d)) as latest_dispute_status,
    exists (select 1 from unnest(disputes) u(d) where d.status = 'chargeback') as has_chargeback,
    status = 'captured' as is_successful, status = 'declined' as is_declined
from ${_attempts} a
left join methods on methods.id = a.payment_method_id
