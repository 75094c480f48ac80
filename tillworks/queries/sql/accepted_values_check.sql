with outsiders(check_name, bad_value) as (
    select 'event_type_values', event_type from raw_web_events
    where event_type not in ('page_view', 'product_view', 'search', 'add_to_cart')
    union all
    select 'referrer_values', referrer_source from raw_sessions
    where referrer_source
        not in ('direct', 'organic_search', 'paid_search', 'social', 'email', 'referral')
    union all
    select 'checkout_status_values', status from raw_checkouts
    where status not in ('completed', 'failed', 'abandoned')
    union all
    select 'attempt_status_values', status from raw_payment_attempts
    where status not in ('captured', 'declined', 'error')
    union all
    select 'channel_values', marketing_event.channel from raw_records
    where kind = 'marketing_event'
        and marketing_event.channel not in ('email', 'sms', 'push', 'social', 'search', 'display')
    union all
    select 'priority_values', ticket.priority from raw_records
    where kind = 'ticket' and ticket.priority not in ('low', 'medium', 'high', 'urgent')
)
select *, count(*) as row_count from outsiders group by all
