with reviews as (select id, review.* from raw_records where kind = 'review'),
decisions as (
    select id, m.action, m.reason
    from (
        select id, unnest(moderation) as m, generate_subscripts(moderation, 1) as place from reviews
    )
    qualify row_number() over (
        partition by id order by m.moderated_at desc nulls last, place desc
    ) = 1
)
select r.id as review_id, product_id, p.name as product_name, status, rating,
    (select count(*) from unnest(votes) u(v) where v.vote_type = 'helpful') as helpful_votes,
    (select count(*) from unnest(votes) u(v) where v.vote_type = 'not_helpful')
        as not_helpful_votes,
    d.action as moderation_action, nullif(d.reason, '') as moderation_reason,
    coalesce(len(responses), 0) as response_count, response_count > 0 as has_response,
    rating <= 2 as is_negative,
    coalesce(rating <= 2, false) and response_count = 0 as needs_response
from reviews r
left join decisions d on d.id = r.id
left join raw_products p on p.sku = r.product_id
