select count(*) as products, avg(has_description::int) as description_rate,
    avg(has_image::int) as image_rate, avg(has_brand::int) as brand_rate,
    avg(has_category::int) as category_rate,
    avg((has_description and has_image and has_brand and has_category)::int)
        as complete_listing_rate,
    count(*) filter (is_missing_price) as missing_price,
    count(*) filter (is_out_of_stock) as out_of_stock, count(*) filter (has_issue) as with_issues
from ${catalogue_health}
