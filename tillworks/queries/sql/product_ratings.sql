select product_id, count(*) as published_review_count,
    (round(100 * sum(rating) / nullif(count(rating), 0)) / 100)::decimal(16, 2) as average_rating,
    count(*) filter (rating >= 4) as positive_review_count,
    count(*) filter (rating <= 2) as negative_review_count
from (select review.* from raw_records where kind = 'review')
where status = 'published'
group by product_id
