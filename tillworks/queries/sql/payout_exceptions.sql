select * exclude (is_reconciled) from ${payout_reconciliation} where not is_reconciled
