with suite(check_type, errors, warnings) as (
    values
        (
            'relationship',
            ['item_order', 'order_customer', 'event_product', 'session_customer', 'checkout_cart'],
            ['event_session', 'attempt_checkout']
        ),
        (
            'unique',
            ['order_unique', 'item_unique', 'event_unique', 'loyalty_customer_unique'],
            ['checkout_coupon_unique', 'review_voter_unique']
        ),
        (
            'accepted_values',
            [
                'event_type_values', 'referrer_values', 'checkout_status_values',
                'attempt_status_values', 'channel_values', 'priority_values'
            ],
            []
        ),
        (
            'rule',
            [
                'order_total_adds_up', 'checkout_completed_has_time', 'refund_within_capture',
                'review_rating_range', 'tax_rate_range'
            ],
            ['order_items_match', 'session_ends_after_start', 'cart_quantity_positive']
        ),
        (
            'not_null',
            ['event_session_filled', 'checkout_cart_filled', 'attempt_checkout_filled'],
            []
        )
),
declared as (
    select unnest(errors) as check_name, check_type, 'error' as severity from suite
    union all select unnest(warnings), check_type, 'warn' from suite
),
failing as (
    select check_name from ${orphan_key_check}
    union all select check_name from ${duplicate_key_check}
    union all select check_name from ${accepted_values_check}
    union all select check_name from ${row_rule_check}
    union all select 'event_session_filled' from raw_web_events where session_id is null
    union all select 'checkout_cart_filled' from raw_checkouts where cart_id is null
    union all select 'attempt_checkout_filled' from raw_payment_attempts where checkout_id is null
)
select d.check_name, check_type, severity, count(f.check_name) as failures,
    case when failures = 0 then 'pass' when severity = 'warn' then 'warn' else 'fail' end as status
from declared d
left join failing f on f.check_name = d.check_name
group by d.check_name, check_type, severity
