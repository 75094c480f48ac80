select return_id, reason, status, inspection_count, resellable_count, refund_amount
from ${return_refunds}
where has_unsellable_items
