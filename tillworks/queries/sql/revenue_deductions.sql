select month, unnest(['discount_amount', 'refunded_amount', 'processing_fee']) as deduction,
    unnest([discount_amount, refunded_amount, processing_fee]) as amount
from ${monthly_profitability}
