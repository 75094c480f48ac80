select
    (select count(*) from ${latest_test_results} where is_failing) as failing_tests,
    (select count(*) from ${inventory_position} where is_below_reorder_point)
        as low_stock_positions,
    (select count(*) from ${payout_reconciliation} where not is_reconciled) as unreconciled_payouts,
    (
        select count(*) from raw_records
        where kind = 'ticket' and ticket.priority in ('high', 'urgent')
            and ticket.status not in ('resolved', 'closed')
    ) as urgent_open_tickets
