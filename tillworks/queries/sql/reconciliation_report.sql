select count(*) as payouts, count(*) filter (not is_reconciled) as unreconciled_payouts,
    avg(is_reconciled::int) as reconciled_rate,
    coalesce(sum(payout_amount), 0)::decimal(16, 2) as paid_out,
    coalesce(sum(abs(discrepancy_amount)) filter (not is_reconciled), 0)::decimal(16, 2)
        as open_discrepancy
from ${payout_reconciliation}
