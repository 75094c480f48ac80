select count(*) as returns, avg(is_refunded::int) as refunded_rate,
    coalesce(sum(refund_amount), 0)::decimal(16, 2) as refund_amount,
    avg(hours_to_refund) as avg_hours_to_refund
from ${return_refunds}
