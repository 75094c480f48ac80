select id as review_id, p.name as product_name, rating, title, body, created_at
from (select id, review.* from raw_records where kind = 'review')
left join raw_products p on p.sku = product_id
where rating <= 2 and coalesce(len(responses), 0) = 0
