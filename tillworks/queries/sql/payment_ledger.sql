with entries(
    source_id, payment_attempt_id, checkout_id, transaction_type, amount_cents, occurred_at
) as (
    select e.id, a.id, checkout_id, 'authorization', e.amount_cents, e.authorized_at
    from raw_payment_attempts a, unnest(authorizations) u(e)
    union all
    select e.id, a.id, checkout_id, 'capture', e.amount_cents, e.captured_at
    from raw_payment_attempts a, unnest(captures) u(e)
    union all
    select e.id, a.id, checkout_id, 'refund', -e.amount_cents,
        coalesce(e.refunded_at, e.requested_at)
    from raw_payment_attempts a, unnest(refunds) u(e)
    where e.status = 'completed'
)
select md5(transaction_type || '-' || source_id) as payment_transaction_id, * from entries
