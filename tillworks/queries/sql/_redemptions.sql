-- Each coupon redemption with its checkout, coupon and promotion.
select c.*, coupons.coupon.code as code, promotions.id as promotion_id, promotions.promotion
from (
    select *, unnest(redemptions) as redemption, generate_subscripts(redemptions, 1) as place
    from ${_checkouts}
) c
left join raw_lookups coupons on coupons.kind = 'coupon' and coupons.id = c.redemption.coupon_id
left join raw_lookups promotions
    on promotions.kind = 'promotion' and promotions.id = coupons.coupon.promotion_id
