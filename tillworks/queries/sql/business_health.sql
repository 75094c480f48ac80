with kpis as ${executive_kpis},
areas(area, measure, strong, watch) as (
    select 'sales', revenue_change_pct::double, 0, -0.05 from kpis
    union all select 'customers', customer_count_change_pct, 0, -0.05 from kpis
    union all select 'inventory', low_stock_count, 1, 4 from kpis
    union all select 'fulfillment', on_time_delivery_rate, 0.9, 0.75 from kpis
    union all select 'returns', refund_rate, 0.05, 0.1 from kpis
    union all select 'products', complete_listing_rate, 0.9, 0.75 from ${catalogue_coverage}
    union all
    select 'payments', avg((status = 'captured')::int), 0.95, 0.9 from raw_payment_attempts
    union all
    select 'marketing', coalesce(avg(roas), 0), 1, 0.5 from ${campaign_performance} where is_active
)
select area, measure,
    case
        when if(area in ('inventory', 'returns'), measure < strong, measure >= strong) then 'Strong'
        when if(area in ('inventory', 'returns'), measure < watch, measure >= watch) then 'Watch'
        else 'Attention'
    end as status
from areas
where exists (select 1 from kpis)
