select 'order_total_adds_up' as check_name, id as row_id from ${_orders}
where order_total <> subtotal + tax_paid
union all
select 'order_items_match', id from ${_baskets} where subtotal <> price
union all
select 'session_ends_after_start', id from raw_sessions where ended_at < started_at
union all
select 'checkout_completed_has_time', id from raw_checkouts
where status = 'completed' and completed_at is null
union all
select 'refund_within_capture', id from ${_attempts} where refunded > captured
union all
select 'review_rating_range', id from raw_records
where kind = 'review' and review.rating not between 1 and 5
union all
select distinct 'cart_quantity_positive', id from raw_records, unnest(cart.line_items) u(l)
where kind = 'cart' and l.quantity <= 0
union all
select 'tax_rate_range', id from raw_lookups
where kind = 'tax_region' and tax_region.tax_rate not between 0 and 0.15
