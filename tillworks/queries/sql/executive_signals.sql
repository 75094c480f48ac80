with kpis as ${executive_kpis},
signals(section, signal, measure) as (
    select 'opportunity', 'revenue_up', revenue_change_pct::double from kpis
    where revenue_change_pct >= 0.05
    union all
    select 'opportunity', 'high_roas', avg(roas) from ${campaign_performance}
    where is_active
    having avg(roas) >= 1.5
    union all
    select 'risk', 'high_refund_rate', refund_rate from kpis where refund_rate >= 0.05
    union all
    select 'risk', alert, n from ${alert_summary} unpivot (n for alert in (*)) where n > 0
    union all
    select 'trend', if(order_count_change_pct >= 0, 'orders_up', 'orders_down'),
        order_count_change_pct
    from kpis
    union all
    select 'trend', if(customer_count_change_pct >= 0, 'customers_up', 'customers_down'),
        customer_count_change_pct
    from kpis
    union all
    select 'trend', 'on_time_delivery', on_time_delivery_rate from kpis
)
select * from signals where measure is not null and exists (select 1 from kpis)
