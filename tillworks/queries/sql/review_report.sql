select count(*) as reviews, avg(rating) as avg_rating, avg(has_response::int) as response_rate,
    count(*) filter (is_negative) as negative_reviews,
    count(*) filter (needs_response) as unanswered_negative_reviews
from ${review_facts}
