with published(step, table_name, row_count) as (
    select 'snapshot', 'customer_accounts_snapshot', count(*) from ${customer_accounts_snapshot}
    union all select 'snapshot', 'products_snapshot', count(*) from ${products_snapshot}
    union all select 'snapshot', 'inventory_levels_snapshot', count(*)
        from ${inventory_levels_snapshot}
    union all select 'build', 'order_items_mart', count(*) from ${order_items_mart}
    union all select 'build', 'orders_mart', count(*) from ${orders_mart}
    union all select 'build', 'customers_mart', count(*) from ${customers_mart}
    union all select 'build', 'store_sales_build', count(*) from ${store_sales_build}
    union all select 'build', 'sales_by_category', count(*) from ${sales_by_category}
    union all select 'build', 'sales_by_location', count(*) from ${sales_by_location}
    union all select 'build', 'order_status_current', count(*) from ${order_status_current}
    union all select 'build', 'order_adjustment_summary', count(*) from ${order_adjustment_summary}
    union all select 'build', 'date_dimension', count(*) from ${date_dimension}
    union all select 'build', 'customer_address_dedup', count(*) from ${customer_address_dedup}
    union all select 'build', 'customer_dimension', count(*) from ${customer_dimension}
    union all select 'build', 'customer_360', count(*) from ${customer_360}
    union all select 'build', 'acquisition_channel_value', count(*)
        from ${acquisition_channel_value}
    union all select 'build', 'retention_cohorts', count(*) from ${retention_cohorts}
    union all select 'build', 'customer_segments', count(*) from raw_customers
    union all select 'build', 'product_dimension', count(*) from ${product_dimension}
    union all select 'build', 'supply_dimension', count(*) from ${supply_dimension}
    union all select 'build', 'category_dimension', count(*) from ${category_dimension}
    union all select 'build', 'product_performance', count(*) from ${product_performance}
    union all select 'build', 'catalogue_health', count(*) from ${catalogue_health}
    union all select 'build', 'web_event_full_refresh', count(*) from ${web_event_full_refresh}
    union all select 'build', 'session_facts', count(*) from ${session_facts}
    union all select 'build', 'session_funnel', count(*) from ${session_funnel}
    union all select 'build', 'cart_line_price_drift', count(*) from ${cart_line_price_drift}
    union all select 'build', 'cart_facts', count(*) from ${cart_facts}
    union all select 'build', 'checkout_facts', count(*) from ${checkout_facts}
    union all select 'build', 'checkout_tax', count(*) from ${checkout_tax}
    union all select 'build', 'coupon_discount_audit', count(*) from ${coupon_discount_audit}
    union all select 'build', 'promotion_performance', count(*) from ${promotion_performance}
    union all select 'build', 'last_touch_attribution', count(*) from ${last_touch_attribution}
    union all select 'build', 'campaign_performance', count(*) from ${campaign_performance}
    union all select 'build', 'payment_facts', count(*) from ${payment_facts}
    union all select 'build', 'payment_ledger', count(*) from ${payment_ledger}
    union all select 'build', 'payout_reconciliation', count(*) from ${payout_reconciliation}
    union all select 'build', 'checkout_revenue', count(*) from ${checkout_revenue}
    union all select 'build', 'monthly_profitability', count(*) from ${monthly_profitability}
    union all select 'build', 'gift_card_balances', count(*) from ${gift_card_balances}
    union all select 'build', 'loyalty_balances', count(*) from ${loyalty_balances}
    union all select 'build', 'inventory_position', count(*) from ${inventory_position}
    union all select 'build', 'purchase_line_fill', count(*) from ${purchase_line_fill}
    union all select 'build', 'fulfillment_performance', count(*) from ${fulfillment_performance}
    union all select 'build', 'shipment_delivery', count(*) from ${shipment_delivery}
    union all select 'build', 'return_refunds', count(*) from ${return_refunds}
    union all select 'build', 'review_facts', count(*) from ${review_facts}
    union all select 'build', 'support_ticket_facts', count(*) from ${support_ticket_facts}
    union all select 'build', 'latest_test_results', count(*) from ${latest_test_results}
    union all select 'build', 'run_health', count(*) from ${run_health}
    union all select 'build', 'executive_kpis', count(*) from ${executive_kpis}
    union all select 'test', 'data_test_run', count(*) from ${data_test_run}
)
select * from published
