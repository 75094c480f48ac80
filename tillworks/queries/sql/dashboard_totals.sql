with pages(figures) as (
    select map {
        'promotions': count(*)::double,
        'redemptions': coalesce(sum(redemption_count), 0),
        'discount_given': coalesce(sum(total_discount_given), 0),
        'promotion_revenue': coalesce(sum(attributed_revenue), 0)
    } from ${promotion_performance}
    union all
    select map {
        'acquired_customers': coalesce(sum(customer_count), 0)::double,
        'channel_lifetime_value': avg(avg_lifetime_value)
    } from ${acquisition_channel_value}
    union all
    select map {
        'campaigns': count(*)::double,
        'campaign_budget': coalesce(sum(budget), 0),
        'campaign_revenue': coalesce(sum(attributed_revenue), 0)
    } from ${campaign_performance}
    union all
    select map {
        'latest_net_revenue': arg_max_null(net_revenue, month)::double,
        'latest_net_margin': arg_max_null(net_margin_pct, month)
    } from ${monthly_profitability}
    union all
    select map {
        'paid_out': coalesce(sum(payout_amount), 0)::double,
        'reconciled_rate': avg(is_reconciled::int),
        'open_discrepancy': coalesce(sum(abs(discrepancy_amount)) filter (not is_reconciled), 0)
    } from ${payout_reconciliation}
    union all
    select map {'test_pass_rate': test_pass_rate} from ${quality_summary}
    union all
    select map {
        'run_success_rate': avg(is_successful::int),
        'failed_runs': count(*) filter (not is_successful),
        'avg_run_seconds': avg(total_seconds)
    } from ${run_health}
)
select unnest(map_keys(figures)) as metric, unnest(map_values(figures)) as amount from pages
