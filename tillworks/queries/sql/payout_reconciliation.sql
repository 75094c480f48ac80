select id as payout_id, status, period_start, period_end,
    (p.amount_cents * 0.01)::decimal(16, 2) as payout_amount,
    (coalesce(sum(net_amount_cents), 0) * 0.01)::decimal(16, 2) as computed_net_amount,
    count(*) as capture_count,
    (payout_amount - computed_net_amount)::decimal(16, 2) as discrepancy_amount,
    abs(discrepancy_amount) <= 0.01 as is_reconciled
from (select id, payout.* from raw_lookups where kind = 'payout') p
left join ${transaction_fees} on period_start <= captured_at and captured_at < period_end
group by id, status, period_start, period_end, p.amount_cents
