select month as latest_month, net_revenue as latest_net_revenue,
    net_margin_pct as latest_net_margin, processing_fee as latest_processing_fee,
    refunded_amount as latest_refunded_amount
from ${monthly_profitability}
qualify month = max(month) over ()
