with settled as (
    select c.amount_cents as cents, c.captured_at,
        min(c.captured_at) over () as earliest,
        earliest - to_days(isodow(earliest)::int - 1) as origin
    from raw_payment_attempts, unnest(captures) u(c)
    where c.amount_cents is not null and c.captured_at is not null
),
weeks as (
    select origin + to_days((date_sub('day', origin, captured_at) // 7 * 7)::int) as period_start,
        count(*) as capture_count, sum(cents)::bigint as gross_cents,
        sum(round_even(cents * 29 / 1000, 0) + 30)::bigint as fee_cents
    from settled
    group by 1
)
select period_start, period_start + interval 7 day as period_end, capture_count, gross_cents,
    fee_cents, gross_cents - fee_cents as amount_cents,
    period_start + interval 9 day as payout_date,
    if(payout_date < '2025-06-16', 'paid', 'pending') as status
from weeks
where gross_cents > fee_cents
