with offers as (
    select *, promotion.promotion_type as promotion_type,
        promotion_type not in ('percentage_off', 'fixed_amount_off') as waives_shipping,
        case
            when promotion_type = 'percentage_off'
                then (subtotal + shipping_cost_cents) * promotion.discount_value // 100
            when promotion_type = 'fixed_amount_off' then promotion.discount_value
            when waives_shipping then shipping_cost_cents
        end as offered,
        if(offered > promotion.max_discount_cents, promotion.max_discount_cents, offered) as capped
    from ${_redemptions}
)
select id as checkout_id, place::int as redemption_number, code, promotion_id, promotion_type,
    redemption.discount_amount_cents as discount_amount_cents,
    if(waives_shipping and capped = 0, 300, capped) as rule_discount_cents,
    discount_amount_cents - rule_discount_cents as difference_cents
from offers
