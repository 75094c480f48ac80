select c.id as capture_id, a.id as payment_attempt_id, c.captured_at, c.amount_cents,
    (round(c.amount_cents * 0.029) + 30)::bigint as fee_cents,
    c.amount_cents - fee_cents as net_amount_cents
from raw_payment_attempts a, unnest(captures) u(c)
