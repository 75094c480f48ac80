select sku as product_id, name as product_name, coalesce(description, '') <> '' as has_description,
    coalesce(len(image_urls), 0) > 0 as has_image, coalesce(brand_id, '') <> '' as has_brand,
    coalesce(len(category_ids), 0) > 0 as has_category, price is null as is_missing_price,
    coalesce(stock.available, 0)::bigint as available_quantity,
    available_quantity <= 0 as is_out_of_stock,
    not (has_description and has_image and has_brand and has_category)
        or is_missing_price or is_out_of_stock as has_issue
from raw_products
left join (
    select product_id as sku, sum(available_quantity) as available
    from ${inventory_position}
    group by 1
) stock using (sku)
